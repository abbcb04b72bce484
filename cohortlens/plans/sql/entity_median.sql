-- uses: panel_views, entity_views
SELECT client_id, measure, median FROM trend
