-- uses: panel_views, entity_views, matrix_views
SELECT e.feature, e.ordinal, s.min_count / e.nonnull AS minority_share
FROM extremes e JOIN value_shares s USING (feature)
WHERE ((e.n_values = 2 AND e.nulls = 0) OR (e.n_values = 1 AND e.nulls > 0)) AND s.min_count / e.nonnull < 0.1
