-- uses: score_views
, grid AS (SELECT DISTINCT run_id, "sample", d AS decile FROM deciles CROSS JOIN range(1, 11) t(d)),
rep AS (
    SELECT g.run_id, g."sample", CAST(g.decile AS INTEGER) AS decile, CAST(count(x.client_id) AS BIGINT) AS clients,
           CAST(count(x.client_id) FILTER (WHERE x.outcome = 1) AS BIGINT) AS positives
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
           CASE WHEN P > 0 THEN cp / P END AS cum_pos, CASE WHEN N > 0 THEN cn / N END AS cum_neg
    FROM tot
),
g AS (SELECT *, 100.0 * abs(cum_pos - cum_neg) AS gap FROM m)
SELECT run_id, "sample", decile, clients, positives, rate, rate / (P / (P + N)) AS lift, cum_pos, cum_neg, gap,
       max(gap) OVER (PARTITION BY run_id, "sample") AS ks,
       CAST(min(decile) FILTER (WHERE gap = (SELECT max(gap) FROM g g2 WHERE g2.run_id = g.run_id AND g2."sample" = g."sample"))
            OVER (PARTITION BY run_id, "sample") AS INTEGER) AS ks_decile
FROM g
