-- uses: panel_views
SELECT client_id, CAST("Month" AS DATE) AS "Month", loaded_at, "Target",
       CAST(len(list_filter([SavingAccount_Balance_FirstDate, SavingAccount_Balance_LastDate,
           SavingAccount_Balance_Average, SavingAccount_Salary_Payment_Amount, SavingAccount_Transfer_In_Amount,
           SavingAccount_ATM_Extraction_Amount, SavingAccount_Service_Payment_Amount,
           SavingAccount_CreditCard_Payment_Amount, SavingAccount_Transfer_Out_Amount,
           SavingAccount_DebitCard_Spend_Amount, SavingAccount_Total_Amount, SavingAccount_Credits_Amounts,
           SavingAccount_Debits_Amounts, CreditCard_Balance_ARG, CreditCard_Balance_DOLLAR, CreditCard_Total_Limit,
           CreditCard_Total_Spending, CreditCard_Revolving, CreditCard_Spending_1_Installment,
           CreditCard_Spending_Installments, CreditCard_Spending_CrossBoarder, CreditCard_Spending_Aut_Debits,
           "Target"], lambda x: x IS NULL)) AS INTEGER) AS null_doubles
FROM panel
