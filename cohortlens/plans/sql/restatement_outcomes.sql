-- uses: restatement_views
SELECT c.restatement_id,
       coalesce(c.rejected, CASE WHEN w.restatement_id IS NOT NULL THEN 'applied' ELSE 'superseded' END) AS outcome
FROM classified c LEFT JOIN winners w ON w.restatement_id = c.restatement_id
