-- uses: raw_numeric_views
SELECT column_name, m AS min_value
FROM (SELECT column_name, min(v) FILTER (WHERE NOT (isnan(v) OR CAST(v AS VARCHAR) ILIKE '%nan')) AS m FROM numeric_long GROUP BY column_name)
WHERE m IS NOT NULL AND m <> 0 AND m > -1 AND m < 1
