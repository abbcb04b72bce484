-- uses: panel_views, entity_views
SELECT client_id, measure, nunique FROM trend WHERE measure NOT IN (SELECT measure FROM money)
