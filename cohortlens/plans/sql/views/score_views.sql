-- Shared view of the score queries: delivered scores with redelivered copies
-- (equal run and client) dropped and without a null score or outcome.
WITH scores AS (
    SELECT run_id, "sample", client_id, score, outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, client_id ORDER BY scored_at) AS rn FROM model_scores)
    WHERE rn = 1 AND score IS NOT NULL AND outcome IS NOT NULL
),
ranked AS (
    SELECT *, 100.0 * (rank() OVER (PARTITION BY run_id, "sample" ORDER BY score)
                       + (count(*) OVER (PARTITION BY run_id, "sample", score) - 1) / 2.0)
              / count(*) OVER (PARTITION BY run_id, "sample") AS porc
    FROM scores
),
edges AS (
    SELECT run_id, "sample", quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
    FROM scores GROUP BY run_id, "sample"
),
good_edges AS (
    SELECT * FROM edges
    WHERE q[1] < q[2] AND q[2] < q[3] AND q[3] < q[4] AND q[4] < q[5] AND q[5] < q[6] AND q[6] < q[7]
      AND q[7] < q[8] AND q[8] < q[9]
),
deciles AS (
    SELECT s.*, CAST(10 - len(list_filter(e.q, lambda x: x < s.score)) AS INTEGER) AS decile
    FROM scores s JOIN good_edges e USING (run_id, "sample")
)
