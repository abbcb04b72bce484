-- uses: panel_views, entity_views, matrix_views
SELECT a, b, abs_corr FROM all_pairs
