-- uses: panel_views, entity_views
SELECT client_id, measure, diff, diff_rel, diff_rel - 100 AS variacion_porc FROM trend
