-- uses: score_views
SELECT run_id, "sample", client_id, score, porc FROM ranked
