SELECT client_id, "Month",
       Operations_Bank + Operations_Terminal + Operations_HomeBanking + Operations_Mobile + Operations_Ivr
         + Operations_Telemarketer + Operations_ATM AS Operations_total,
       Operations_HomeBanking + Operations_Mobile + Operations_Ivr + Operations_Telemarketer AS Operations_digitales,
       Operations_Bank + Operations_Terminal + Operations_ATM AS Operations_in_person,
       CreditCard_Payment_Aut_Debit + CreditCard_Payment_External + CreditCard_Payment_Cash + CreditCard_Payment_Web
         + CreditCard_Payment_ATM + CreditCard_Payment_TAS AS CreditCard_Payment_total,
       CreditCard_Payment_Aut_Debit + CreditCard_Payment_Web AS CreditCard_Payment_digitales,
       CreditCard_Payment_External + CreditCard_Payment_Cash + CreditCard_Payment_ATM + CreditCard_Payment_TAS
         AS CreditCard_Payment_in_person
FROM client_months
