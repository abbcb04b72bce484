-- uses: panel_views
SELECT DISTINCT p.client_id, p."Target" FROM panel p CROSS JOIN win w WHERE p."Month" IN (w.label1, w.label2)
