-- Shared views of the panel queries: clean panel rows, the month windows, the
-- labelled cohort and its feature-month rows. NaN in double columns reads as NULL.
WITH panel AS (
    SELECT * REPLACE (
        CASE WHEN (isnan("Target") OR CAST("Target" AS VARCHAR) ILIKE '%nan') THEN NULL ELSE "Target" END AS "Target",
        CASE WHEN (isnan(SavingAccount_Balance_FirstDate) OR CAST(SavingAccount_Balance_FirstDate AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Balance_FirstDate END AS SavingAccount_Balance_FirstDate,
        CASE WHEN (isnan(SavingAccount_Balance_LastDate) OR CAST(SavingAccount_Balance_LastDate AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Balance_LastDate END AS SavingAccount_Balance_LastDate,
        CASE WHEN (isnan(SavingAccount_Balance_Average) OR CAST(SavingAccount_Balance_Average AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Balance_Average END AS SavingAccount_Balance_Average,
        CASE WHEN (isnan(SavingAccount_Salary_Payment_Amount) OR CAST(SavingAccount_Salary_Payment_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Salary_Payment_Amount END AS SavingAccount_Salary_Payment_Amount,
        CASE WHEN (isnan(SavingAccount_Transfer_In_Amount) OR CAST(SavingAccount_Transfer_In_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Transfer_In_Amount END AS SavingAccount_Transfer_In_Amount,
        CASE WHEN (isnan(SavingAccount_ATM_Extraction_Amount) OR CAST(SavingAccount_ATM_Extraction_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_ATM_Extraction_Amount END AS SavingAccount_ATM_Extraction_Amount,
        CASE WHEN (isnan(SavingAccount_Service_Payment_Amount) OR CAST(SavingAccount_Service_Payment_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Service_Payment_Amount END AS SavingAccount_Service_Payment_Amount,
        CASE WHEN (isnan(SavingAccount_CreditCard_Payment_Amount) OR CAST(SavingAccount_CreditCard_Payment_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_CreditCard_Payment_Amount END AS SavingAccount_CreditCard_Payment_Amount,
        CASE WHEN (isnan(SavingAccount_Transfer_Out_Amount) OR CAST(SavingAccount_Transfer_Out_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Transfer_Out_Amount END AS SavingAccount_Transfer_Out_Amount,
        CASE WHEN (isnan(SavingAccount_DebitCard_Spend_Amount) OR CAST(SavingAccount_DebitCard_Spend_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_DebitCard_Spend_Amount END AS SavingAccount_DebitCard_Spend_Amount,
        CASE WHEN (isnan(SavingAccount_Total_Amount) OR CAST(SavingAccount_Total_Amount AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Total_Amount END AS SavingAccount_Total_Amount,
        CASE WHEN (isnan(SavingAccount_Credits_Amounts) OR CAST(SavingAccount_Credits_Amounts AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Credits_Amounts END AS SavingAccount_Credits_Amounts,
        CASE WHEN (isnan(SavingAccount_Debits_Amounts) OR CAST(SavingAccount_Debits_Amounts AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Debits_Amounts END AS SavingAccount_Debits_Amounts,
        CASE WHEN (isnan(CreditCard_Balance_ARG) OR CAST(CreditCard_Balance_ARG AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Balance_ARG END AS CreditCard_Balance_ARG,
        CASE WHEN (isnan(CreditCard_Balance_DOLLAR) OR CAST(CreditCard_Balance_DOLLAR AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Balance_DOLLAR END AS CreditCard_Balance_DOLLAR,
        CASE WHEN (isnan(CreditCard_Total_Limit) OR CAST(CreditCard_Total_Limit AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Total_Limit END AS CreditCard_Total_Limit,
        CASE WHEN (isnan(CreditCard_Total_Spending) OR CAST(CreditCard_Total_Spending AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Total_Spending END AS CreditCard_Total_Spending,
        CASE WHEN (isnan(CreditCard_Revolving) OR CAST(CreditCard_Revolving AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Revolving END AS CreditCard_Revolving,
        CASE WHEN (isnan(CreditCard_Spending_1_Installment) OR CAST(CreditCard_Spending_1_Installment AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Spending_1_Installment END AS CreditCard_Spending_1_Installment,
        CASE WHEN (isnan(CreditCard_Spending_Installments) OR CAST(CreditCard_Spending_Installments AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Spending_Installments END AS CreditCard_Spending_Installments,
        CASE WHEN (isnan(CreditCard_Spending_CrossBoarder) OR CAST(CreditCard_Spending_CrossBoarder AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Spending_CrossBoarder END AS CreditCard_Spending_CrossBoarder,
        CASE WHEN (isnan(CreditCard_Spending_Aut_Debits) OR CAST(CreditCard_Spending_Aut_Debits AS VARCHAR) ILIKE '%nan') THEN NULL ELSE CreditCard_Spending_Aut_Debits END AS CreditCard_Spending_Aut_Debits
    )
    FROM client_months
    WHERE regexp_full_match("Month", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime("Month", '%Y-%m-%d') IS NOT NULL
),
win AS (
    SELECT L,
           strftime(L - INTERVAL 8 MONTH, '%Y-%m-%d') AS first_feature,
           strftime(L - INTERVAL 3 MONTH, '%Y-%m-%d') AS cutoff,
           strftime(L - INTERVAL 2 MONTH, '%Y-%m-%d') AS gap,
           strftime(L - INTERVAL 1 MONTH, '%Y-%m-%d') AS label1,
           strftime(L, '%Y-%m-%d') AS label2,
           strftime(L - INTERVAL 2 MONTH, '%Y-%m-%d') AS after_cutoff
    FROM (SELECT max(CAST("Month" AS DATE)) AS L FROM panel)
),
cohort AS (
    SELECT p.client_id,
           CASE WHEN bool_or(p."Month" IN (w.label1, w.label2) AND p."Target" = 1) THEN 1.0
                WHEN bool_or(p."Month" IN (w.label1, w.label2) AND p."Target" = 0) THEN 0.0 END AS "Target"
    FROM panel p CROSS JOIN win w
    GROUP BY p.client_id
    HAVING count(*) = 9
       AND bool_or(p."Month" = w.cutoff AND p.Package_Active = 'No' AND p.CreditCard_CoBranding = 'No')
),
feature_rows AS (
    SELECT p.* FROM panel p CROSS JOIN win w
    WHERE p."Month" BETWEEN w.first_feature AND w.cutoff
      AND p.client_id IN (SELECT client_id FROM cohort)
)
