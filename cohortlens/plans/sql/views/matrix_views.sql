, flag_names AS (
    SELECT column_name AS feature, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name = 'client_months' AND data_type = 'VARCHAR'
      AND column_name NOT IN ('Month', 'First_product_dt', 'Last_product_dt', 'Client_Age_grp', 'Region',
                              'CreditCard_Product')
),
measure_names AS (
    SELECT column_name AS measure, column_name || '_mean' AS feature,
           CAST(20 + row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name = 'client_months' AND data_type IN ('BIGINT', 'DOUBLE') AND column_name NOT IN ('client_id', 'Target')
),
flag_long AS (
    SELECT * FROM (
        SELECT f.client_id, COLUMNS(lambda c: c IN ('CreditCard_Premium', 'CreditCard_Active', 'CreditCard_CoBranding',
            'Loan_Active', 'Mortgage_Active', 'SavingAccount_Active_ARG_Salary', 'SavingAccount_Active_ARG',
            'SavingAccount_Active_DOLLAR', 'DebitCard_Active', 'Investment_Active', 'Package_Active', 'Insurance_Life',
            'Insurance_Home', 'Insurance_Accidents', 'Insurance_Mobile', 'Insurance_ATM', 'Insurance_Unemployment',
            'Sex', 'Mobile', 'Email'))
        FROM feature_rows f CROSS JOIN win w WHERE f."Month" = w.cutoff
    ) UNPIVOT INCLUDE NULLS (txt FOR feature IN (COLUMNS(* EXCLUDE (client_id))))
),
matrix AS (
    SELECT c.client_id, n.feature, n.ordinal,
           CAST(max((MAP {'Yes': 1, 'M': 1, 'No': 0, 'F': 0})[l.txt]) AS DOUBLE) AS value, c."Target"
    FROM cohort c CROSS JOIN flag_names n
    LEFT JOIN flag_long l ON l.client_id = c.client_id AND l.feature = n.feature
    GROUP BY c.client_id, n.feature, n.ordinal, c."Target"
    UNION ALL
    SELECT c.client_id, n.feature, n.ordinal, avg(m.v) AS value, c."Target"
    FROM cohort c CROSS JOIN measure_names n
    LEFT JOIN measures_long m ON m.client_id = c.client_id AND m.measure = n.measure
    GROUP BY c.client_id, n.feature, n.ordinal, c."Target"
),
pairs AS (
    SELECT a.feature AS a, b.feature AS b, a.ordinal AS oa, b.ordinal AS ob,
           CASE WHEN count(*) >= 2 AND var_pop(a.value) > 0 AND var_pop(b.value) > 0
                THEN least(abs(corr(a.value, b.value)), 1.0) END AS abs_corr
    FROM matrix a JOIN matrix b ON a.client_id = b.client_id AND a.ordinal < b.ordinal
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY a.feature, b.feature, a.ordinal, b.ordinal
),
all_pairs AS (
    SELECT x.feature AS a, y.feature AS b, x.ordinal AS oa, y.ordinal AS ob, p.abs_corr
    FROM (SELECT DISTINCT feature, ordinal FROM matrix) x JOIN (SELECT DISTINCT feature, ordinal FROM matrix) y
      ON x.ordinal < y.ordinal
    LEFT JOIN pairs p ON p.a = x.feature AND p.b = y.feature
),
extremes AS (
    SELECT feature, ordinal, min(value) AS mn, max(value) AS mx, count(value) AS nonnull,
           count(*) - count(value) AS nulls, count(DISTINCT value) AS n_values
    FROM matrix GROUP BY feature, ordinal
),
value_shares AS (
    SELECT feature, min(k) AS min_count FROM (SELECT feature, value, count(*) AS k FROM matrix WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY feature
)
