WITH t AS (
    SELECT CASE WHEN regexp_full_match("Month", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime("Month", '%Y-%m-%d') AS DATE) END AS month,
           client_id,
           (coalesce(SavingAccount_Balance_Average < 0, false) OR coalesce(CreditCard_Balance_ARG < 0, false)
            OR coalesce(CreditCard_Balance_DOLLAR < 0, false) OR coalesce(CreditCard_Total_Spending < 0, false)
            OR coalesce(CreditCard_Spending_1_Installment < 0, false) OR coalesce(CreditCard_Spending_Aut_Debits < 0, false)
            OR coalesce(CreditCard_Revolving < 0, false) OR coalesce(SavingAccount_Days_with_use > 31, false)
            OR coalesce(SavingAccount_Days_with_Debits > 31, false)) AS v
    FROM client_months
)
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       CAST(CASE WHEN month IS NOT NULL THEN count(*) FILTER (WHERE v) END AS BIGINT) AS violations
FROM t GROUP BY month
