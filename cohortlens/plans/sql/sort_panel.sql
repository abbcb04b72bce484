-- uses: panel_views
SELECT client_id, "Month", CAST(row_number() OVER (PARTITION BY client_id ORDER BY "Month") AS INTEGER) AS seq FROM panel
