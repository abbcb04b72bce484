-- uses: panel_views
, ops AS (
    SELECT client_id,
           count(*) FILTER (WHERE (Operations_Bank + Operations_Terminal + Operations_HomeBanking + Operations_Mobile
                                   + Operations_Ivr + Operations_Telemarketer + Operations_ATM) <> 0) AS ops_months
    FROM feature_rows GROUP BY client_id
)
SELECT CAST(coalesce(o.ops_months, 0) AS INTEGER) AS ops_months, CAST(count(*) AS BIGINT) AS clients,
       CAST(count(*) FILTER (WHERE c."Target" = 1) AS BIGINT) AS positives,
       round_even(100.0 * count(*) FILTER (WHERE c."Target" = 1) / count(*), 3) AS target_pct
FROM cohort c LEFT JOIN ops o USING (client_id)
WHERE c."Target" IS NOT NULL
GROUP BY 1
