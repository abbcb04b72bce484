WITH long AS (
    UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE ("Target", SavingAccount_Balance_FirstDate, SavingAccount_Balance_LastDate,
                                             SavingAccount_Balance_Average, SavingAccount_Salary_Payment_Amount,
                                             SavingAccount_Transfer_In_Amount, SavingAccount_ATM_Extraction_Amount,
                                             SavingAccount_Service_Payment_Amount, SavingAccount_CreditCard_Payment_Amount,
                                             SavingAccount_Transfer_Out_Amount, SavingAccount_DebitCard_Spend_Amount,
                                             SavingAccount_Total_Amount, SavingAccount_Credits_Amounts,
                                             SavingAccount_Debits_Amounts, CreditCard_Balance_ARG, CreditCard_Balance_DOLLAR,
                                             CreditCard_Total_Limit, CreditCard_Total_Spending, CreditCard_Revolving,
                                             CreditCard_Spending_1_Installment, CreditCard_Spending_Installments,
                                             CreditCard_Spending_CrossBoarder, CreditCard_Spending_Aut_Debits,
                                             loaded_at)) AS VARCHAR) FROM client_months)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM counts
