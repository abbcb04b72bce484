-- uses: panel_views
SELECT client_id FROM panel GROUP BY client_id HAVING count(*) = 9
