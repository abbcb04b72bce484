-- uses: panel_views, entity_views
SELECT client_id, measure, first, last FROM trend
