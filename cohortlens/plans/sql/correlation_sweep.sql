-- uses: panel_views, entity_views, matrix_views
, best AS (SELECT b, max(abs_corr) AS m FROM all_pairs WHERE abs_corr IS NOT NULL GROUP BY b)
SELECT t.threshold, CAST(count(best.b) FILTER (WHERE best.m > t.threshold) AS INTEGER) AS dropped
FROM (VALUES (0.7), (0.8), (0.9)) t(threshold) CROSS JOIN best GROUP BY t.threshold
