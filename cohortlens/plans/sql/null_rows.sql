-- uses: panel_views
SELECT client_id, "Month", SavingAccount_Balance_FirstDate, SavingAccount_Balance_LastDate
FROM feature_rows WHERE SavingAccount_Balance_Average IS NULL
