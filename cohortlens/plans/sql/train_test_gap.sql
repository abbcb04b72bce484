-- uses: score_views
, grid AS (SELECT DISTINCT run_id, "sample", d AS decile FROM deciles CROSS JOIN range(1, 11) t(d)),
rep AS (
    SELECT g.run_id, g."sample", g.decile, count(x.client_id) AS clients,
           count(x.client_id) FILTER (WHERE x.outcome = 1) AS positives
    FROM grid g LEFT JOIN deciles x ON x.run_id = g.run_id AND x."sample" = g."sample" AND x.decile = g.decile
    GROUP BY g.run_id, g."sample", g.decile
),
tot AS (
    SELECT *, sum(positives) OVER w AS P, sum(clients - positives) OVER w AS N,
           sum(positives) OVER (w ORDER BY decile) AS cp, sum(clients - positives) OVER (w ORDER BY decile) AS cn
    FROM rep WINDOW w AS (PARTITION BY run_id, "sample")
),
m AS (
    SELECT *, CASE WHEN clients > 0 THEN positives / clients END AS rate,
           100.0 * abs(CASE WHEN P > 0 THEN cp / P END - CASE WHEN N > 0 THEN cn / N END) AS gap
    FROM tot
),
s AS (
    SELECT run_id, "sample", max(gap) AS ks,
           max(CASE WHEN decile = 1 THEN rate / (P / (P + N)) END) AS top_lift
    FROM m GROUP BY run_id, "sample"
),
shape AS (
    SELECT run_id, bool_and(coalesce(rate <= prev_rate, true)) AS rank_ordered,
           max(clients) / min(clients) AS size_ratio
    FROM (SELECT *, lag(rate) OVER (PARTITION BY run_id ORDER BY decile) AS prev_rate
          FROM m WHERE "sample" = 'test' AND clients > 0)
    GROUP BY run_id
)
SELECT tr.run_id, tr.top_lift AS top_lift_train, te.top_lift AS top_lift_test, te.top_lift - tr.top_lift AS lift_diff,
       tr.ks AS ks_train, te.ks AS ks_test, te.ks - tr.ks AS ks_diff, sh.rank_ordered, sh.size_ratio
FROM s tr JOIN s te ON tr.run_id = te.run_id AND tr."sample" = 'train' AND te."sample" = 'test'
LEFT JOIN shape sh ON sh.run_id = tr.run_id
