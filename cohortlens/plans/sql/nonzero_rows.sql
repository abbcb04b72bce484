-- uses: panel_views
, t AS (
    SELECT client_id, SavingAccount_Transactions_Transactions,
           Operations_Bank + Operations_Terminal + Operations_HomeBanking + Operations_Mobile + Operations_Ivr
             + Operations_Telemarketer + Operations_ATM AS Operations_total,
           CreditCard_Payment_Aut_Debit + CreditCard_Payment_External + CreditCard_Payment_Cash + CreditCard_Payment_Web
             + CreditCard_Payment_ATM + CreditCard_Payment_TAS AS CreditCard_Payment_total
    FROM feature_rows
)
SELECT * FROM t
WHERE coalesce(SavingAccount_Transactions_Transactions <> 0, true) AND coalesce(Operations_total <> 0, true)
  AND coalesce(CreditCard_Payment_total <> 0, true)
