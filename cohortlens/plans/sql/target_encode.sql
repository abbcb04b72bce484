-- uses: panel_views, snapshot_views
SELECT x.client_id, x."Month", ra.rate AS Client_Age_grp_te, rr.rate AS Region_te, rp.rate AS CreditCard_Product_te
FROM cleaned x
LEFT JOIN rates ra ON ra.variable = 'Client_Age_grp' AND ra.category = x.Client_Age_grp
LEFT JOIN rates rr ON rr.variable = 'Region' AND rr.category = x.Region
LEFT JOIN rates rp ON rp.variable = 'CreditCard_Product' AND rp.category = x.CreditCard_Product
