-- uses: panel_views
, per_client AS (SELECT client_id, count(*) AS k FROM panel GROUP BY client_id)
SELECT 'rows_per_client' AS metric, CAST(k AS VARCHAR) AS bucket, CAST(count(*) AS BIGINT) AS n FROM per_client GROUP BY k
UNION ALL SELECT 'complete_clients', NULL, CAST(count(*) AS BIGINT) FROM per_client WHERE k = 9
UNION ALL SELECT 'eligible_clients', NULL, CAST(count(DISTINCT p.client_id) AS BIGINT) FROM panel p CROSS JOIN win w
    WHERE p."Month" = w.cutoff AND p.Package_Active = 'No' AND p.CreditCard_CoBranding = 'No'
UNION ALL SELECT 'cohort_clients', NULL, CAST(count(*) AS BIGINT) FROM cohort
UNION ALL SELECT 'cohort_by_label', CAST(CAST("Target" AS INTEGER) AS VARCHAR), CAST(count(*) AS BIGINT) FROM cohort GROUP BY 2
UNION ALL SELECT 'feature_rows_by_month', "Month", CAST(count(*) AS BIGINT) FROM feature_rows GROUP BY "Month"
