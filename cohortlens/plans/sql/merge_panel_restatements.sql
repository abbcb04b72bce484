-- uses: restatement_views
SELECT client_id, "Month", column_name, restatement_id, restated_at, new_value FROM winners
