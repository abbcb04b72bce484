-- uses: score_views
, cuts AS (
    SELECT run_id, list(edge ORDER BY cut_no) AS e FROM (SELECT DISTINCT run_id, cut_no, edge FROM decile_cuts)
    GROUP BY run_id
),
good AS (SELECT * FROM cuts WHERE len(e) = 11 AND list_sort(e) = e AND len(list_distinct(e)) = 11)
SELECT r.run_id, r."sample", r.client_id, r.score,
       CASE WHEN r.score > c.e[1] AND r.score <= c.e[11]
            THEN CAST(10 - len(list_filter(c.e[2:10], lambda x: x < r.score)) AS INTEGER) END AS decile,
       r.porc
FROM ranked r JOIN good c USING (run_id)
