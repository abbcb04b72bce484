-- uses: panel_views, snapshot_views
, dated AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(First_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(First_product_dt, '%Y-%m-%d') END AS fd,
           CASE WHEN regexp_full_match(Last_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(Last_product_dt, '%Y-%m-%d') END AS ld
    FROM snap s
)
SELECT d.client_id, ra.rate AS Client_Age_grp, rr.rate AS Region, rp.rate AS CreditCard_Product,
       CAST(date_diff('day', d.fd, d.ld) AS INTEGER) AS Days_between_first_and_last_product,
       CAST(date_diff('day', d.ld, CAST(w.cutoff AS DATE) + INTERVAL 1 MONTH) AS INTEGER) AS Recency_in_days,
       CAST((MAP {'Yes': 1, 'M': 1, 'No': 0, 'F': 0})[COLUMNS(lambda c: c IN ('CreditCard_Premium', 'CreditCard_Active',
           'CreditCard_CoBranding', 'Loan_Active', 'Mortgage_Active', 'SavingAccount_Active_ARG_Salary',
           'SavingAccount_Active_ARG', 'SavingAccount_Active_DOLLAR', 'DebitCard_Active', 'Investment_Active',
           'Package_Active', 'Insurance_Life', 'Insurance_Home', 'Insurance_Accidents', 'Insurance_Mobile',
           'Insurance_ATM', 'Insurance_Unemployment', 'Sex', 'Mobile', 'Email'))] AS INTEGER),
       d."Target"
FROM dated d CROSS JOIN win w
LEFT JOIN rates ra ON ra.variable = 'Client_Age_grp' AND ra.category = d.Client_Age_grp
LEFT JOIN rates rr ON rr.variable = 'Region' AND rr.category = d.Region
LEFT JOIN rates rp ON rp.variable = 'CreditCard_Product' AND rp.category = d.CreditCard_Product
