-- uses: panel_views, entity_views
SELECT client_id, measure, ptp FROM trend
