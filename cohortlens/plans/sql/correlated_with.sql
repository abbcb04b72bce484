-- uses: panel_views, entity_views, matrix_views
SELECT 'Operations_Mobile_mean' AS chosen, a AS feature, abs_corr FROM all_pairs
WHERE b = 'Operations_Mobile_mean' AND abs_corr > 0.5
