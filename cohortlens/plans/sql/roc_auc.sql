-- uses: score_views
, c AS (
    SELECT run_id, "sample", score, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome = 0) AS neg
    FROM scores GROUP BY run_id, "sample", score
),
r AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, "sample" ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM c
)
SELECT run_id, "sample",
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY run_id, "sample"
