, binning_input AS (SELECT * FROM client_months)
