-- uses: panel_views, entity_views
SELECT client_id, measure, min, max, mean, median, sum, count_nonzero, var, std, nunique, ptp, diff, diff_rel,
       diff_rel - 100 AS variacion_porc
FROM trend
