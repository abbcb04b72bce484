-- uses: score_views
SELECT run_id, "sample", client_id, score, decile FROM deciles
