-- uses: panel_views, entity_views, matrix_views
SELECT feature, ordinal FROM extremes WHERE mn IS NOT NULL AND mn = mx
