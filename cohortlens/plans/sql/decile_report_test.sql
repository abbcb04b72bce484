-- uses: score_views
, te AS (SELECT * FROM scores WHERE "sample" = 'test'),
on_train AS (
    SELECT te.*, 'train_edges' AS scheme, CAST(10 - len(list_filter(e.q, lambda x: x < te.score)) AS INTEGER) AS decile
    FROM te JOIN good_edges e ON e.run_id = te.run_id AND e."sample" = 'train'
),
on_own AS (SELECT *, 'own_quantiles' AS scheme FROM deciles WHERE "sample" = 'test'),
both_ AS (
    SELECT run_id, scheme, decile, client_id, score, outcome FROM on_train
    UNION ALL SELECT run_id, scheme, decile, client_id, score, outcome FROM on_own
),
grid AS (SELECT DISTINCT run_id, scheme, d AS decile FROM both_ CROSS JOIN range(1, 11) t(d))
SELECT g.run_id, g.scheme, CAST(g.decile AS INTEGER) AS decile, CAST(count(b.client_id) AS BIGINT) AS clients,
       CAST(count(b.client_id) FILTER (WHERE b.outcome = 1) AS BIGINT) AS positives, min(b.score) AS min_score
FROM grid g LEFT JOIN both_ b ON b.run_id = g.run_id AND b.scheme = g.scheme AND b.decile = g.decile
GROUP BY g.run_id, g.scheme, g.decile
