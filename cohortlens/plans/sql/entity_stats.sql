-- uses: panel_views, entity_views
SELECT client_id, measure, min, max, mean, sum, var, std FROM trend
