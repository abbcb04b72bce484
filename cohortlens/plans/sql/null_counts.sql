-- uses: panel_views
SELECT column_name, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls
FROM (SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM feature_rows)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
GROUP BY column_name
