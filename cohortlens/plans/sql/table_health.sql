WITH cols AS (
    SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END AS data_type
    FROM information_schema.columns WHERE table_name = 'client_months'
),
long AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM client_months)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
per AS (
    SELECT l.column_name, c.data_type,
           count(*) FILTER (WHERE l.v IS NULL OR (c.data_type = 'double' AND lower(l.v) IN ('nan', '-nan'))) AS null_count,
           count(*) FILTER (WHERE c.data_type = 'double' AND lower(l.v) IN ('inf', '-inf', 'infinity', '-infinity')) AS inf_count
    FROM long l JOIN cols c USING (column_name) GROUP BY l.column_name, c.data_type
)
SELECT column_name, data_type, CAST(null_count AS BIGINT) AS null_count, CAST(inf_count AS BIGINT) AS inf_count,
       (column_name LIKE '%\_x' ESCAPE '\' OR column_name LIKE '%\_y' ESCAPE '\') AS join_suffix,
       CAST((SELECT count(*) FROM client_months) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM cols) AS INTEGER) AS n_columns
FROM per
