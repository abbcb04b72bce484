SELECT client_id, "Month",
       SavingAccount_Credits_Transactions / CASE WHEN SavingAccount_Days_with_use = 0 THEN 1 ELSE SavingAccount_Days_with_use END
           AS SavingAccount_Transactions_Transactions_DAYS_prom,
       SavingAccount_Credits_Transactions / CASE WHEN SavingAccount_Days_with_Credits = 0 THEN 1 ELSE SavingAccount_Days_with_Credits END
           AS SavingAccount_Credits_Transactions_DAYS_prom,
       SavingAccount_Debits_Transactions / CASE WHEN SavingAccount_Days_with_Debits = 0 THEN 1 ELSE SavingAccount_Days_with_Debits END
           AS SavingAccount_Debits_Transactions_DAYS_prom
FROM client_months
