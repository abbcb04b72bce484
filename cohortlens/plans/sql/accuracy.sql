-- uses: score_views
SELECT run_id, "sample", avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) = outcome THEN 1.0 ELSE 0.0 END)
           AS accuracy
FROM scores GROUP BY run_id, "sample"
