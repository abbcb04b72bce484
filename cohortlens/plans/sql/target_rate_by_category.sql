-- uses: panel_views
, at_label AS (SELECT p.* FROM panel p CROSS JOIN win w WHERE p."Month" = w.label1),
region_fill AS (SELECT Region FROM at_label WHERE Region IS NOT NULL GROUP BY Region ORDER BY count(*) DESC, Region LIMIT 1),
region AS (SELECT client_id, coalesce(min(Region), (SELECT Region FROM region_fill)) AS Region FROM at_label GROUP BY client_id),
product AS (SELECT client_id, min(CreditCard_Product) AS P FROM at_label GROUP BY client_id),
commonest AS (
    SELECT r.P FROM feature_rows f LEFT JOIN product r USING (client_id) WHERE r.P IS NOT NULL
    GROUP BY r.P ORDER BY count(*) DESC, r.P LIMIT 1
),
snap AS (
    SELECT f.client_id, c."Target", f.Client_Age_grp, g.Region,
           CASE WHEN f.CreditCard_Active = 'No' THEN '0' WHEN r.P IS NOT NULL THEN r.P
                WHEN f.CreditCard_Active = 'Yes' THEN (SELECT P FROM commonest) ELSE '0' END AS CreditCard_Product
    FROM feature_rows f CROSS JOIN win w
    JOIN cohort c USING (client_id) LEFT JOIN region g USING (client_id) LEFT JOIN product r USING (client_id)
    WHERE f."Month" = w.cutoff AND c."Target" IS NOT NULL
),
long AS (
    SELECT 'Client_Age_grp' AS variable, Client_Age_grp AS category, "Target" FROM snap
    UNION ALL SELECT 'Region', Region, "Target" FROM snap
    UNION ALL SELECT 'CreditCard_Product', CreditCard_Product, "Target" FROM snap
)
SELECT variable, category, CAST(count(*) FILTER (WHERE "Target" = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE "Target" = 0) AS BIGINT) AS negatives,
       round_even(100.0 * count(*) FILTER (WHERE "Target" = 1)
                  / (count(*) FILTER (WHERE "Target" = 1) + count(*) FILTER (WHERE "Target" = 0)), 3) AS target_pct
FROM long WHERE category IS NOT NULL GROUP BY variable, category
