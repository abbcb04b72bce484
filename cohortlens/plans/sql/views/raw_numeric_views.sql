-- Every bigint or double column of the raw extract in long form, NaN kept as NaN.
WITH numeric_long AS (
    SELECT * FROM (SELECT CAST(COLUMNS(* EXCLUDE ("Month", First_product_dt, Last_product_dt, Client_Age_grp, Region,
                                             CreditCard_Premium, CreditCard_Active, CreditCard_CoBranding, Loan_Active,
                                             Mortgage_Active, SavingAccount_Active_ARG_Salary, SavingAccount_Active_ARG,
                                             SavingAccount_Active_DOLLAR, DebitCard_Active, Investment_Active,
                                             Package_Active, Insurance_Life, Insurance_Home, Insurance_Accidents,
                                             Insurance_Mobile, Insurance_ATM, Insurance_Unemployment, Sex, Mobile, Email,
                                             CreditCard_Product, loaded_at)) AS DOUBLE) FROM client_months)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
