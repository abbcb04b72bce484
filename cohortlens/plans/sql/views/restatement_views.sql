-- Classified corrections: target column as spelled in the panel, its type, and the first rejection reason.
WITH panel_columns AS (
    SELECT column_name AS col, lower(column_name) AS key,
           CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' ELSE 'string' END AS typ
    FROM information_schema.columns
    WHERE table_name = 'client_months' AND column_name NOT IN ('client_id', 'Month', 'loaded_at')
),
corrections AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restatement_id) AS rn FROM panel_restatements) WHERE rn = 1
),
panel_keys AS (SELECT DISTINCT client_id, "Month" FROM client_months),
classified AS (
    SELECT c.*, pc.col, pc.typ,
           CASE WHEN pc.col IS NULL THEN 'unknown_column'
                WHEN k.client_id IS NULL THEN 'no_panel_row'
                WHEN c.new_value IS NOT NULL AND pc.typ = 'double'
                     AND NOT regexp_full_match(c.new_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'unparsable_value'
                WHEN c.new_value IS NOT NULL AND pc.typ = 'bigint'
                     AND NOT (regexp_full_match(c.new_value, '[+-]?[0-9]+') AND TRY_CAST(c.new_value AS BIGINT) IS NOT NULL)
                     THEN 'unparsable_value'
           END AS rejected
    FROM corrections c
    LEFT JOIN panel_columns pc ON pc.key = lower(trim(c.column_name))
    LEFT JOIN panel_keys k ON k.client_id = c.client_id AND k."Month" = c."Month"
),
winners AS (
    SELECT client_id, "Month", col AS column_name,
           arg_max(restatement_id, (restated_at, restatement_id)) AS restatement_id,
           max(restated_at) AS restated_at,
           arg_max(new_value, (restated_at, restatement_id)) AS new_value
    FROM classified WHERE rejected IS NULL GROUP BY client_id, "Month", col
)
