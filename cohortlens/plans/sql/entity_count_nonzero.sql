-- uses: panel_views, entity_views
SELECT client_id, measure, count_nonzero FROM trend
