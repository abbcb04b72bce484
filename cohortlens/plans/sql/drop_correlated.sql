-- uses: panel_views, entity_views, matrix_views
SELECT b AS feature, ob AS ordinal, max(abs_corr) AS max_corr FROM all_pairs WHERE abs_corr IS NOT NULL
GROUP BY b, ob HAVING max(abs_corr) > 0.8
