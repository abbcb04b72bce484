-- uses: panel_views
SELECT client_id, "Month",
       coalesce(SavingAccount_Balance_Average, (SavingAccount_Balance_FirstDate + SavingAccount_Balance_LastDate) / 2)
           AS SavingAccount_Balance_Average
FROM feature_rows
