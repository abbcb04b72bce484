SELECT client_id, "Month" AS month_text,
       CASE WHEN regexp_full_match("Month", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("Month", '%Y-%m-%d') AS DATE) END AS month_date,
       CASE WHEN regexp_full_match(First_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(First_product_dt, '%Y-%m-%d') AS DATE) END AS first_product_date,
       CASE WHEN regexp_full_match(Last_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Last_product_dt, '%Y-%m-%d') AS DATE) END AS last_product_date
FROM client_months
