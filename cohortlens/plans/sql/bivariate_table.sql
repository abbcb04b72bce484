-- uses: score_views
, binned AS (SELECT *, round_even(porc / 100.0 * 10, 0) + 0.0 AS bin FROM ranked)
SELECT run_id, "sample", bin AS rank, round_even(min(score), 1) + 0.0 AS min, round_even(max(score), 1) + 0.0 AS max,
       CAST(count(DISTINCT client_id) AS BIGINT) AS Clients, CAST(sum(outcome) AS BIGINT) AS "Target",
       CAST(round_even(100.0 * sum(outcome) / count(DISTINCT client_id), 0) AS BIGINT) AS target_p
FROM binned GROUP BY run_id, "sample", bin
