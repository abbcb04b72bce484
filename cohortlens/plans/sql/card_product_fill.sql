-- uses: panel_views
, at_label AS (SELECT p.* FROM panel p CROSS JOIN win w WHERE p."Month" = w.label1),
per_client AS (SELECT client_id, min(CreditCard_Product) AS P FROM at_label GROUP BY client_id),
looked AS (SELECT f.client_id, f."Month", f.CreditCard_Active AS A, r.P FROM feature_rows f LEFT JOIN per_client r USING (client_id)),
commonest AS (SELECT P FROM looked WHERE P IS NOT NULL GROUP BY P ORDER BY count(*) DESC, P LIMIT 1)
SELECT client_id, "Month",
       CASE WHEN A = 'No' THEN '0' WHEN P IS NOT NULL THEN P WHEN A = 'Yes' THEN (SELECT P FROM commonest) ELSE '0' END
           AS CreditCard_Product,
       CASE WHEN A = 'No' THEN 1 WHEN P IS NOT NULL THEN 2 WHEN A = 'Yes' THEN 3 ELSE 4 END AS rule
FROM looked
