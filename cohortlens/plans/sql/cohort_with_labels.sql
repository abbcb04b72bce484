-- uses: panel_views
SELECT client_id, "Target" FROM cohort
