-- uses: score_views
, c AS (
    SELECT run_id, "sample", score, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome = 0) AS neg
    FROM scores GROUP BY run_id, "sample", score
),
r AS (
    SELECT *, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp,
           sum(pos) OVER (PARTITION BY run_id, "sample") AS P, sum(neg) OVER (PARTITION BY run_id, "sample") AS N,
           row_number() OVER (PARTITION BY run_id, "sample" ORDER BY score DESC) - 1 AS i,
           count(*) OVER (PARTITION BY run_id, "sample") AS m
    FROM c WINDOW w AS (PARTITION BY run_id, "sample" ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
nb AS (
    SELECT *, lag(fp) OVER o AS fp_prev, lag(tp) OVER o AS tp_prev, lead(fp) OVER o AS fp_next, lead(tp) OVER o AS tp_next
    FROM r WHERE P > 0 AND N > 0 WINDOW o AS (PARTITION BY run_id, "sample" ORDER BY i)
),
kept AS (
    SELECT run_id, "sample", i, score AS threshold, fp / N AS fpr, tp / P AS tpr FROM nb
    WHERE NOT (i > 0 AND i < m - 1 AND fp - fp_prev = fp_next - fp AND tp - tp_prev = tp_next - tp)
    UNION ALL SELECT DISTINCT run_id, "sample", -1, NULL, 0.0, 0.0 FROM nb
)
SELECT run_id, "sample", CAST(row_number() OVER (PARTITION BY run_id, "sample" ORDER BY i) - 1 AS INTEGER) AS point,
       threshold, fpr, tpr
FROM kept
