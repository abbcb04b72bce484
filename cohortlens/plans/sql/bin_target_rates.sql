-- uses: panel_views, binning_cutoff_rows, binning_views
SELECT rule_set, bin, CAST(count(*) AS BIGINT) AS clients, CAST(count(*) FILTER (WHERE "Target" = 1) AS BIGINT) AS positives,
       round_even(100.0 * count(*) FILTER (WHERE "Target" = 1) / count(*), 3) AS target_pct
FROM binned_rows GROUP BY rule_set, bin
