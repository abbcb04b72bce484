-- uses: raw_numeric_views
SELECT column_name, CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zeros
FROM numeric_long GROUP BY column_name HAVING count(*) FILTER (WHERE v = 0) > 0
