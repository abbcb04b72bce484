-- uses: panel_views
, d AS (
    SELECT p.client_id,
           CASE WHEN regexp_full_match(First_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(First_product_dt, '%Y-%m-%d') END AS f,
           CASE WHEN regexp_full_match(Last_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(Last_product_dt, '%Y-%m-%d') END AS l,
           CAST(w.cutoff AS DATE) + INTERVAL 1 MONTH AS nxt
    FROM feature_rows p CROSS JOIN win w WHERE p."Month" = w.cutoff
)
SELECT client_id, CAST(date_diff('day', f, l) AS INTEGER) AS Days_between_first_and_last_product,
       CAST(date_diff('day', l, nxt) AS INTEGER) AS Recency_in_days
FROM d
