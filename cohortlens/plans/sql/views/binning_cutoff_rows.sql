, binning_input AS (
    SELECT f.* REPLACE (c."Target" AS "Target") FROM feature_rows f CROSS JOIN win w JOIN cohort c USING (client_id)
    WHERE f."Month" = w.cutoff AND c."Target" IS NOT NULL
)
