-- uses: panel_views
SELECT client_id, "Month", loaded_at, "Target" FROM feature_rows
