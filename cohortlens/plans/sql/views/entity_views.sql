, measures_long AS (
    SELECT * FROM (
        SELECT client_id, "Month",
               CAST(COLUMNS(* EXCLUDE (client_id, "Month", "Target", First_product_dt, Last_product_dt, Client_Age_grp,
                                       Region, CreditCard_Premium, CreditCard_Active, CreditCard_CoBranding, Loan_Active,
                                       Mortgage_Active, SavingAccount_Active_ARG_Salary, SavingAccount_Active_ARG,
                                       SavingAccount_Active_DOLLAR, DebitCard_Active, Investment_Active, Package_Active,
                                       Insurance_Life, Insurance_Home, Insurance_Accidents, Insurance_Mobile, Insurance_ATM,
                                       Insurance_Unemployment, Sex, Mobile, Email, CreditCard_Product, loaded_at)) AS DOUBLE)
        FROM feature_rows
    ) UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (client_id, "Month"))))
),
money(measure) AS (
    VALUES ('SavingAccount_Balance_FirstDate'), ('SavingAccount_Balance_LastDate'), ('SavingAccount_Balance_Average'),
           ('SavingAccount_Salary_Payment_Amount'), ('SavingAccount_Transfer_In_Amount'),
           ('SavingAccount_ATM_Extraction_Amount'), ('SavingAccount_Service_Payment_Amount'),
           ('SavingAccount_CreditCard_Payment_Amount'), ('SavingAccount_Transfer_Out_Amount'),
           ('SavingAccount_DebitCard_Spend_Amount'), ('SavingAccount_Total_Amount'), ('SavingAccount_Credits_Amounts'),
           ('SavingAccount_Debits_Amounts'), ('CreditCard_Balance_ARG'), ('CreditCard_Balance_DOLLAR'),
           ('CreditCard_Total_Spending'), ('CreditCard_Revolving'), ('CreditCard_Spending_1_Installment'),
           ('CreditCard_Spending_Installments'), ('CreditCard_Spending_CrossBoarder'), ('CreditCard_Spending_Aut_Debits')
),
entity AS (
    SELECT client_id, measure, min(v) AS min, max(v) AS max, avg(v) AS mean, median(v) AS median,
           coalesce(sum(v), 0.0) AS sum, CAST(count(*) FILTER (WHERE v <> 0) AS INTEGER) AS count_nonzero,
           var_samp(v) AS var, stddev_samp(v) AS std,
           CAST(CASE WHEN measure IN (SELECT measure FROM money) THEN count(DISTINCT round_even(v / 1000.0, 0) + 0.0)
                     ELSE count(DISTINCT v + 0.0) END AS INTEGER) AS nunique,
           max(v) - min(v) AS ptp,
           (min({'m': "Month", 'v': v}) FILTER (WHERE v IS NOT NULL)).v AS first,
           (max({'m': "Month", 'v': v}) FILTER (WHERE v IS NOT NULL)).v AS last
    FROM measures_long GROUP BY client_id, measure
),
trend AS (
    SELECT *, last - first AS diff,
           100.0 * last / CASE WHEN first = 0 THEN 1 ELSE first END AS diff_rel
    FROM entity
)
