-- uses: panel_views
, flags AS (
    UNPIVOT (
        SELECT client_id, "Month", loaded_at, COLUMNS(lambda c: c IN ('CreditCard_Premium', 'CreditCard_Active', 'CreditCard_CoBranding',
            'Loan_Active', 'Mortgage_Active', 'SavingAccount_Active_ARG_Salary', 'SavingAccount_Active_ARG', 'SavingAccount_Active_DOLLAR',
            'DebitCard_Active', 'Investment_Active', 'Package_Active', 'Insurance_Life', 'Insurance_Home', 'Insurance_Accidents',
            'Insurance_Mobile', 'Insurance_ATM', 'Insurance_Unemployment'))
        FROM panel
    ) ON COLUMNS(* EXCLUDE (client_id, "Month", loaded_at)) INTO NAME product VALUE flag
),
newest AS (SELECT client_id, "Month", max(loaded_at) AS loaded_at FROM panel GROUP BY ALL),
states AS (
    SELECT client_id, date_trunc('month', CAST("Month" AS DATE)) AS m, product,
           max(CASE WHEN flag IN ('Yes', 'M') THEN 1 WHEN flag IN ('No', 'F') THEN 0 END) AS state
    FROM flags JOIN newest USING (client_id, "Month", loaded_at) GROUP BY ALL
),
chances AS (
    SELECT a.client_id, a.m, a.product AS offered, b.state AS taken
    FROM states a JOIN states b ON a.client_id = b.client_id AND a.product = b.product AND b.m = a.m + INTERVAL 1 MONTH
    WHERE a.state = 0 AND b.state IS NOT NULL
),
base AS (SELECT offered, 100.0 * sum(taken) / count(*) AS base_rate FROM chances GROUP BY offered),
pairs AS (
    SELECT s.product AS held, c.offered, count(*) AS chances, sum(c.taken) AS takeups
    FROM chances c JOIN states s ON s.client_id = c.client_id AND s.m = c.m AND s.state = 1 GROUP BY ALL
),
products AS (SELECT DISTINCT column_name AS product FROM information_schema.columns
             WHERE table_name = 'client_months' AND (column_name LIKE 'Insurance%' OR column_name LIKE '%\_Active%' ESCAPE '\'
                   OR column_name IN ('CreditCard_Premium', 'CreditCard_CoBranding')))
SELECT h.product AS held, o.product AS offered, coalesce(chances, 0) AS chances, CAST(coalesce(takeups, 0) AS BIGINT) AS takeups,
       100.0 * takeups / chances AS rate, base_rate,
       CASE WHEN base_rate > 0 THEN 100.0 * takeups / chances / base_rate END AS lift
FROM products h JOIN products o ON h.product <> o.product
LEFT JOIN pairs p ON p.held = h.product AND p.offered = o.product
LEFT JOIN base b ON b.offered = o.product
