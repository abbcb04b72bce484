, rule_sets AS (
    SELECT rule_set, any_value(column_name) AS column_name, arg_min(default_value, range_no) AS default_value
    FROM bin_rules GROUP BY rule_set
),
binned_rows AS (
    SELECT b.rid, b.client_id, b."Month", b."Target", s.rule_set, b.v AS value,
           coalesce((SELECT r.bin_value FROM bin_rules r
                     WHERE r.rule_set = s.rule_set AND b.v BETWEEN r.lo AND r.hi ORDER BY r.range_no LIMIT 1),
                    s.default_value) AS bin
    FROM (
        SELECT *, CASE WHEN isnan(raw) OR CAST(raw AS VARCHAR) ILIKE '%nan' THEN NULL ELSE raw END AS v FROM (
            SELECT row_number() OVER () AS rid, client_id, "Month", "Target",
                   CAST(COLUMNS(* EXCLUDE (client_id, "Month", "Target", First_product_dt, Last_product_dt,
                                Client_Age_grp, Region, CreditCard_Premium, CreditCard_Active, CreditCard_CoBranding,
                                Loan_Active, Mortgage_Active, SavingAccount_Active_ARG_Salary, SavingAccount_Active_ARG,
                                SavingAccount_Active_DOLLAR, DebitCard_Active, Investment_Active, Package_Active,
                                Insurance_Life, Insurance_Home, Insurance_Accidents, Insurance_Mobile, Insurance_ATM,
                                Insurance_Unemployment, Sex, Mobile, Email, CreditCard_Product, loaded_at)) AS DOUBLE)
            FROM binning_input
        ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (rid, client_id, "Month", "Target"))))
    ) b JOIN rule_sets s USING (column_name)
)
