WITH b AS (
    SELECT client_id, "Month",
           CASE WHEN (isnan(SavingAccount_Balance_FirstDate) OR CAST(SavingAccount_Balance_FirstDate AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Balance_FirstDate END AS f,
           CASE WHEN (isnan(SavingAccount_Balance_LastDate) OR CAST(SavingAccount_Balance_LastDate AS VARCHAR) ILIKE '%nan') THEN NULL ELSE SavingAccount_Balance_LastDate END AS l
    FROM client_months
)
SELECT client_id, "Month", l - f AS SavingAccount_Balance_last_minus_first_date,
       100.0 * l / CASE WHEN f = 0 THEN 1 ELSE f END AS SavingAccount_Balance_last_minus_first_date_porc
FROM b
