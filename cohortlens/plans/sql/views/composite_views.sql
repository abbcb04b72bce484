, usage AS (
    SELECT client_id, "Month", SavingAccount_CreditCard_Payment_Amount AS amount, CreditCard_Total_Limit AS lim,
           SavingAccount_CreditCard_Payment_Transactions AS cc_tx, SavingAccount_Days_with_use AS days_use,
           Operations_Bank + Operations_Terminal + Operations_HomeBanking + Operations_Mobile + Operations_Ivr
             + Operations_Telemarketer + Operations_ATM AS ops,
           Operations_Bank + Operations_Terminal + Operations_ATM AS ops_pers,
           CreditCard_Payment_Aut_Debit + CreditCard_Payment_External + CreditCard_Payment_Cash + CreditCard_Payment_Web
             + CreditCard_Payment_ATM + CreditCard_Payment_TAS AS pay,
           CreditCard_Payment_External + CreditCard_Payment_Cash + CreditCard_Payment_ATM + CreditCard_Payment_TAS AS pay_pers,
           CreditCard_Payment_Aut_Debit AS aut, CreditCard_Payment_TAS AS tas
    FROM feature_rows
),
per_client AS (
    SELECT client_id, max(amount) AS a,
           100.0 * (max({'m': "Month", 'v': lim}) FILTER (WHERE lim IS NOT NULL)).v
             / CASE WHEN (min({'m': "Month", 'v': lim}) FILTER (WHERE lim IS NOT NULL)).v = 0 THEN 1
                    ELSE (min({'m': "Month", 'v': lim}) FILTER (WHERE lim IS NOT NULL)).v END AS b,
           CAST(count(*) FILTER (WHERE ops <> 0) AS DOUBLE) AS w_operations,
           CAST(count(*) FILTER (WHERE cc_tx <> 0) AS DOUBLE) AS w_transactions,
           CAST(max(pay) AS DOUBLE) AS w_payment,
           CAST(count(*) FILTER (WHERE days_use <> 0) AS DOUBLE) AS days_nz, CAST(min(days_use) AS DOUBLE) AS days_min,
           CAST(max(pay_pers) AS DOUBLE) AS pay_pers_max,
           max(100.0 * ops_pers / CASE WHEN ops = 0 THEN 1 ELSE ops END) AS pers_porc_max,
           max(aut) AS aut_max, max(tas) AS tas_max
    FROM usage GROUP BY client_id
),
bounds AS (
    SELECT min(a) AS a0, max(a) AS a1, min(b) AS b0, max(b) AS b1, min(days_nz) AS d0, max(days_nz) AS d1,
           min(days_min) AS m0, max(days_min) AS m1, min(w_transactions) AS t0, max(w_transactions) AS t1,
           min(w_operations) AS o0, max(w_operations) AS o1, min(w_payment) AS p0, max(w_payment) AS p1,
           min(pay_pers_max) AS q0, max(pay_pers_max) AS q1
    FROM per_client
),
scaled AS (
    SELECT c.*,
           CASE WHEN a1 = a0 THEN CASE WHEN a IS NOT NULL THEN 0.0 END ELSE (a - a0) / (a1 - a0) END AS sa,
           CASE WHEN b1 = b0 THEN CASE WHEN b IS NOT NULL THEN 0.0 END ELSE (b - b0) / (b1 - b0) END AS sb,
           CASE WHEN d1 = d0 THEN CASE WHEN days_nz IS NOT NULL THEN 0.0 END ELSE (days_nz - d0) / (d1 - d0) END AS sd,
           CASE WHEN m1 = m0 THEN CASE WHEN days_min IS NOT NULL THEN 0.0 END ELSE (days_min - m0) / (m1 - m0) END AS sm,
           CASE WHEN t1 = t0 THEN CASE WHEN w_transactions IS NOT NULL THEN 0.0 END ELSE (w_transactions - t0) / (t1 - t0) END AS st,
           CASE WHEN o1 = o0 THEN CASE WHEN w_operations IS NOT NULL THEN 0.0 END ELSE (w_operations - o0) / (o1 - o0) END AS so,
           CASE WHEN p1 = p0 THEN CASE WHEN w_payment IS NOT NULL THEN 0.0 END ELSE (w_payment - p0) / (p1 - p0) END AS sp,
           CASE WHEN q1 = q0 THEN CASE WHEN pay_pers_max IS NOT NULL THEN 0.0 END ELSE (pay_pers_max - q0) / (q1 - q0) END AS sq
    FROM per_client c CROSS JOIN bounds
)
