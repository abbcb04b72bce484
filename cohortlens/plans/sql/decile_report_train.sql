-- uses: score_views
, tr AS (SELECT * FROM deciles WHERE "sample" = 'train'),
grid AS (SELECT DISTINCT run_id, d AS decile FROM tr CROSS JOIN range(1, 11) t(d))
SELECT g.run_id, CAST(g.decile AS INTEGER) AS decile, CAST(count(t.client_id) AS BIGINT) AS clients,
       CAST(count(t.client_id) FILTER (WHERE t.outcome = 1) AS BIGINT) AS positives, min(t.score) AS min_score
FROM grid g LEFT JOIN tr t ON t.run_id = g.run_id AND t.decile = g.decile
GROUP BY g.run_id, g.decile
