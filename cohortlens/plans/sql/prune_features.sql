-- uses: panel_views, entity_views, matrix_views
, constant AS (SELECT feature FROM extremes WHERE mn IS NOT NULL AND mn = mx),
rare AS (
    SELECT e.feature FROM extremes e JOIN value_shares s USING (feature)
    WHERE ((e.n_values = 2 AND e.nulls = 0) OR (e.n_values = 1 AND e.nulls > 0)) AND s.min_count / e.nonnull < 0.1
),
rest AS (SELECT feature, ordinal FROM extremes WHERE feature NOT IN (SELECT feature FROM constant)
                                               AND feature NOT IN (SELECT feature FROM rare)),
correlated AS (
    SELECT b FROM all_pairs WHERE a IN (SELECT feature FROM rest) AND b IN (SELECT feature FROM rest)
    GROUP BY b HAVING max(abs_corr) > 0.8
)
SELECT feature, ordinal FROM rest WHERE feature NOT IN (SELECT b FROM correlated)
