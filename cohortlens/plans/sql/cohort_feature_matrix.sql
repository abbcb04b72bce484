-- uses: panel_views, entity_views, matrix_views
SELECT client_id, feature, ordinal, value, "Target" FROM matrix
