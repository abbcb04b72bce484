-- uses: panel_views
, complete AS (SELECT client_id FROM panel GROUP BY client_id HAVING count(*) = 9),
wide AS (
    SELECT "Month", CAST(COLUMNS([
        'SavingAccount_Balance_FirstDate', 'SavingAccount_Balance_LastDate', 'SavingAccount_Balance_Average',
        'SavingAccount_Days_with_use', 'SavingAccount_Days_with_Credits', 'SavingAccount_Days_with_Debits',
        'SavingAccount_Salary_Payment_Transactions', 'SavingAccount_Salary_Payment_Amount',
        'SavingAccount_Transfer_In_Transactions', 'SavingAccount_Transfer_In_Amount',
        'SavingAccount_ATM_Extraction_Transactions', 'SavingAccount_ATM_Extraction_Amount',
        'SavingAccount_Service_Payment_Transactions', 'SavingAccount_Service_Payment_Amount',
        'SavingAccount_CreditCard_Payment_Transactions', 'SavingAccount_CreditCard_Payment_Amount',
        'SavingAccount_Transfer_Out_Transactions', 'SavingAccount_Transfer_Out_Amount',
        'SavingAccount_DebitCard_Spend_Transactions', 'SavingAccount_DebitCard_Spend_Amount',
        'SavingAccount_Transactions_Transactions', 'SavingAccount_Credits_Transactions', 'SavingAccount_Debits_Transactions',
        'SavingAccount_Total_Amount', 'SavingAccount_Credits_Amounts', 'SavingAccount_Debits_Amounts', 'Operations_Bank',
        'Operations_Terminal', 'Operations_HomeBanking', 'Operations_Mobile', 'Operations_Ivr', 'Operations_Telemarketer',
        'Operations_ATM', 'CreditCard_Payment_Aut_Debit', 'CreditCard_Payment_External', 'CreditCard_Payment_Cash',
        'CreditCard_Payment_Web', 'CreditCard_Payment_ATM', 'CreditCard_Payment_TAS', 'CreditCard_Balance_ARG',
        'CreditCard_Balance_DOLLAR', 'CreditCard_Total_Limit', 'CreditCard_Total_Spending', 'CreditCard_Revolving',
        'CreditCard_Spending_1_Installment', 'CreditCard_Spending_Installments', 'CreditCard_Spending_CrossBoarder',
        'CreditCard_Spending_Aut_Debits', 'Investment_Numbers'
    ]) AS DOUBLE)
    FROM panel WHERE client_id IN (SELECT client_id FROM complete)
),
long AS (
    SELECT measure, v, u."Month" BETWEEN w.first_feature AND w.cutoff AS base,
           CASE WHEN u."Month" IN (w.gap, w.label1, w.label2) THEN u."Month" END AS later
    FROM (FROM wide UNPIVOT INCLUDE NULLS (v FOR measure IN (* EXCLUDE ("Month")))) u CROSS JOIN win w
),
edges AS (SELECT measure, list_distinct(quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS e FROM long WHERE base AND v IS NOT NULL GROUP BY measure),
binned AS (
    SELECT l.*, CASE WHEN v IS NULL THEN -1 ELSE coalesce(len(list_filter(e, lambda x: x < v)), 0) END AS bin
    FROM long l LEFT JOIN edges USING (measure)
),
months AS (SELECT measure, later AS m, count(*) AS month_rows FROM long WHERE later IS NOT NULL GROUP BY ALL),
bases AS (SELECT measure, count(*) FILTER (WHERE base) AS base_rows FROM long GROUP BY measure),
shares AS (
    SELECT m.measure, m.m, month_rows, bin,
           greatest(0.0001, count(*) FILTER (WHERE b.base) / base_rows::DOUBLE) AS p,
           greatest(0.0001, count(*) FILTER (WHERE b.later = m.m) / month_rows::DOUBLE) AS q
    FROM binned b JOIN months m USING (measure) JOIN bases USING (measure) GROUP BY m.measure, m.m, month_rows, base_rows, bin
)
SELECT measure, CAST(m AS DATE) AS "month", month_rows, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL
