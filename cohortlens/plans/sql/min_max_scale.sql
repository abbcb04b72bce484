-- uses: panel_views, entity_views, matrix_views
SELECT m.client_id, m.feature, m.value,
       CASE WHEN m.value IS NULL THEN NULL WHEN e.mx = e.mn THEN 0.0 ELSE (m.value - e.mn) / (e.mx - e.mn) END AS scaled
FROM matrix m JOIN extremes e USING (feature)
