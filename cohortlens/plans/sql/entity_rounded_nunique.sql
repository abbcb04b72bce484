-- uses: panel_views, entity_views
SELECT client_id, measure, nunique AS rounded_nunique FROM trend WHERE measure IN (SELECT measure FROM money)
