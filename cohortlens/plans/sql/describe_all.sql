-- uses: raw_numeric_views
, num AS (
    SELECT column_name, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
           quantile_cont(v, [0.25, 0.5, 0.75]) AS q, max(v) AS mx
    FROM (SELECT column_name, CASE WHEN isnan(v) OR CAST(v AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v END AS v
          FROM numeric_long)
    GROUP BY column_name
),
txt_long AS (
    SELECT * FROM (SELECT COLUMNS(lambda c: c IN ('Month', 'First_product_dt', 'Last_product_dt', 'Client_Age_grp',
        'Region', 'CreditCard_Premium', 'CreditCard_Active', 'CreditCard_CoBranding', 'Loan_Active', 'Mortgage_Active',
        'SavingAccount_Active_ARG_Salary', 'SavingAccount_Active_ARG', 'SavingAccount_Active_DOLLAR', 'DebitCard_Active',
        'Investment_Active', 'Package_Active', 'Insurance_Life', 'Insurance_Home', 'Insurance_Accidents',
        'Insurance_Mobile', 'Insurance_ATM', 'Insurance_Unemployment', 'Sex', 'Mobile', 'Email', 'CreditCard_Product'))
        FROM client_months)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
txt_counts AS (SELECT column_name, v, count(*) AS n FROM txt_long WHERE v IS NOT NULL GROUP BY column_name, v),
txt_names AS (SELECT DISTINCT column_name FROM txt_long),
txt AS (
    SELECT t.column_name, coalesce(sum(c.n), 0) AS cnt, count(c.v) AS nd, min({'neg': -c.n, 'v': c.v}) AS top
    FROM txt_names t LEFT JOIN txt_counts c USING (column_name) GROUP BY t.column_name
)
SELECT column_name, CAST(cnt AS BIGINT) AS count, mean, std, mn AS min, q[1] AS p25, q[2] AS p50, q[3] AS p75,
       mx AS max, CAST(NULL AS BIGINT) AS n_distinct, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_freq
FROM num
UNION ALL
SELECT column_name, CAST(cnt AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(nd AS BIGINT),
       CASE WHEN cnt > 0 THEN top.v END, CASE WHEN cnt > 0 THEN CAST(-top.neg AS BIGINT) END
FROM txt
