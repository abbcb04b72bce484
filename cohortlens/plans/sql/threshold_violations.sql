WITH rules(column_name, rule, threshold) AS (
    VALUES ('SavingAccount_Balance_Average', 'lt', 0.0), ('CreditCard_Balance_ARG', 'lt', 0.0),
           ('CreditCard_Balance_DOLLAR', 'lt', 0.0), ('CreditCard_Total_Spending', 'lt', 0.0),
           ('CreditCard_Spending_1_Installment', 'lt', 0.0), ('CreditCard_Spending_Aut_Debits', 'lt', 0.0),
           ('CreditCard_Revolving', 'lt', 0.0), ('SavingAccount_Days_with_use', 'gt', 31.0),
           ('SavingAccount_Days_with_Debits', 'gt', 31.0)
),
long AS (
    SELECT * FROM (SELECT CAST(COLUMNS(lambda c: c IN ('SavingAccount_Balance_Average', 'CreditCard_Balance_ARG',
                      'CreditCard_Balance_DOLLAR', 'CreditCard_Total_Spending', 'CreditCard_Spending_1_Installment',
                      'CreditCard_Spending_Aut_Debits', 'CreditCard_Revolving', 'SavingAccount_Days_with_use',
                      'SavingAccount_Days_with_Debits')) AS DOUBLE) FROM client_months)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT r.column_name, r.rule, r.threshold,
       CAST(count(l.v) FILTER (WHERE NOT (isnan(l.v) OR CAST(l.v AS VARCHAR) ILIKE '%nan') AND ((r.rule = 'lt' AND l.v < r.threshold)
                                                        OR (r.rule = 'gt' AND l.v > r.threshold))) AS BIGINT) AS violations
FROM rules r LEFT JOIN long l USING (column_name)
GROUP BY r.column_name, r.rule, r.threshold
