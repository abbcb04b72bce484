-- uses: panel_views, binning_all_rows, binning_views
SELECT client_id, "Month", rule_set, value, bin FROM binned_rows
