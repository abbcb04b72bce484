-- uses: panel_views
SELECT DISTINCT p.client_id FROM panel p CROSS JOIN win w
WHERE p."Month" = w.cutoff AND p.Package_Active = 'No' AND p.CreditCard_CoBranding = 'No'
