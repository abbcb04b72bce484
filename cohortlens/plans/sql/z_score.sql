-- uses: panel_views, entity_views, matrix_views
, fit AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM matrix GROUP BY feature)
SELECT m.client_id, m.feature,
       CASE WHEN m.value IS NULL THEN NULL WHEN f.sd = 0 THEN 0.0 ELSE (m.value - f.mu) / f.sd END AS z
FROM matrix m JOIN fit f USING (feature)
