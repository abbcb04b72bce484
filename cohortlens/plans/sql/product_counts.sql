WITH e AS (
    SELECT client_id, "Month",
           CAST((MAP {'Yes': 1, 'No': 0})[COLUMNS(lambda c: c IN ('CreditCard_Premium', 'CreditCard_Active', 'Loan_Active', 'Mortgage_Active',
                          'SavingAccount_Active_ARG_Salary', 'SavingAccount_Active_ARG', 'SavingAccount_Active_DOLLAR',
                          'DebitCard_Active', 'Investment_Active', 'Insurance_Life', 'Insurance_Home',
                          'Insurance_Accidents', 'Insurance_Mobile', 'Insurance_ATM', 'Insurance_Unemployment'))]
                AS INTEGER)
    FROM client_months
)
SELECT client_id, "Month",
       CreditCard_Premium + CreditCard_Active + Loan_Active + Mortgage_Active + SavingAccount_Active_ARG_Salary
         + SavingAccount_Active_ARG + SavingAccount_Active_DOLLAR + DebitCard_Active + Investment_Active + Insurance_Life
         + Insurance_Home + Insurance_Accidents + Insurance_Mobile + Insurance_ATM + Insurance_Unemployment
         AS Quantity_Active_Products,
       CreditCard_Active + SavingAccount_Active_ARG + SavingAccount_Active_DOLLAR + DebitCard_Active
         AS Quantity_Common_Active_Product,
       CreditCard_Active + SavingAccount_Active_ARG + DebitCard_Active AS Cantidad_Productos_Mas_Comunes_Activos
FROM e
