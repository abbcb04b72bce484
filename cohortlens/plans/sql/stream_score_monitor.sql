WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, client_id ORDER BY scored_at) AS rn FROM model_scores)
    WHERE rn = 1
)
SELECT run_id, "sample", CAST(count(*) AS BIGINT) AS clients, CAST(count(score) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS positives, avg(score) AS mean_score
FROM s GROUP BY run_id, "sample"
