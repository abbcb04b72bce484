-- uses: panel_views
, usable AS (
    -- Copies share their id, so the latest correction of a cell is the same with or without them.
    SELECT client_id, "Month", lower(trim(column_name)) AS col, arg_max(struct_pack(v := new_value), (restated_at, restatement_id)).v AS v
    FROM panel_restatements
    WHERE lower(trim(column_name)) IN ('package_active', 'creditcard_cobranding')
       OR lower(trim(column_name)) = 'target' AND (new_value IS NULL OR regexp_full_match(new_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    GROUP BY ALL
),
corrected AS (
    SELECT p.client_id, p."Month",
           CASE WHEN t.col IS NULL THEN p."Target" ELSE CAST(t.v AS DOUBLE) END AS "Target",
           CASE WHEN k.col IS NULL THEN p.Package_Active ELSE k.v END AS Package_Active,
           CASE WHEN b.col IS NULL THEN p.CreditCard_CoBranding ELSE b.v END AS CreditCard_CoBranding
    FROM panel p
    LEFT JOIN usable t ON t.client_id = p.client_id AND t."Month" = p."Month" AND t.col = 'target'
    LEFT JOIN usable k ON k.client_id = p.client_id AND k."Month" = p."Month" AND k.col = 'package_active'
    LEFT JOIN usable b ON b.client_id = p.client_id AND b."Month" = p."Month" AND b.col = 'creditcard_cobranding'
),
refreshed AS (
    SELECT p.client_id,
           CASE WHEN bool_or(p."Month" IN (w.label1, w.label2) AND p."Target" = 1) THEN 1.0
                WHEN bool_or(p."Month" IN (w.label1, w.label2) AND p."Target" = 0) THEN 0.0 END AS "Target"
    FROM corrected p CROSS JOIN win w
    GROUP BY p.client_id
    HAVING count(*) = 9
       AND bool_or(p."Month" = w.cutoff AND p.Package_Active = 'No' AND p.CreditCard_CoBranding = 'No')
)
SELECT coalesce(o.client_id, n.client_id) AS client_id,
       CASE WHEN o.client_id IS NULL THEN 'entered' WHEN n.client_id IS NULL THEN 'left'
            WHEN o."Target" IS DISTINCT FROM n."Target" THEN 'relabelled' ELSE 'unchanged' END AS change,
       o."Target" AS old_target, n."Target" AS new_target
FROM cohort o FULL JOIN refreshed n ON o.client_id = n.client_id
