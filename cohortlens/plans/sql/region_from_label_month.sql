-- uses: panel_views
, at_label AS (SELECT p.* FROM panel p CROSS JOIN win w WHERE p."Month" = w.label1),
fill AS (SELECT Region FROM at_label WHERE Region IS NOT NULL GROUP BY Region ORDER BY count(*) DESC, Region LIMIT 1),
per_client AS (SELECT client_id, coalesce(min(Region), (SELECT Region FROM fill)) AS Region FROM at_label GROUP BY client_id)
SELECT f.client_id, f."Month", r.Region FROM feature_rows f LEFT JOIN per_client r USING (client_id)
