-- uses: panel_views
SELECT CAST(m AS DATE) AS month,
       CASE WHEN k >= 3 THEN 'feature' WHEN k = 2 THEN 'gap' ELSE 'label' END AS role,
       k = 3 AS is_cutoff
FROM (SELECT L - to_months(k) AS m, k FROM win CROSS JOIN range(0, 9) t(k))
