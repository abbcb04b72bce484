SELECT client_id, "Month",
       CAST((MAP {'Yes': 1, 'M': 1, 'No': 0, 'F': 0})[COLUMNS(lambda c: c IN ('CreditCard_Premium', 'CreditCard_Active',
           'CreditCard_CoBranding', 'Loan_Active', 'Mortgage_Active', 'SavingAccount_Active_ARG_Salary',
           'SavingAccount_Active_ARG', 'SavingAccount_Active_DOLLAR', 'DebitCard_Active', 'Investment_Active',
           'Package_Active', 'Insurance_Life', 'Insurance_Home', 'Insurance_Accidents', 'Insurance_Mobile',
           'Insurance_ATM', 'Insurance_Unemployment', 'Sex', 'Mobile', 'Email'))] AS INTEGER)
FROM client_months
