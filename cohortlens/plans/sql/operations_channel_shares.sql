WITH t AS (
    SELECT client_id, "Month", Operations_Bank AS b, Operations_Terminal AS t, Operations_HomeBanking AS h,
           Operations_Mobile AS m, Operations_Ivr AS i, Operations_Telemarketer AS k, Operations_ATM AS a,
           Operations_HomeBanking + Operations_Mobile + Operations_Ivr + Operations_Telemarketer AS dig,
           Operations_Bank + Operations_Terminal + Operations_ATM AS pers,
           Operations_Bank + Operations_Terminal + Operations_HomeBanking + Operations_Mobile + Operations_Ivr
             + Operations_Telemarketer + Operations_ATM AS tot
    FROM client_months
),
d AS (
    SELECT *, CASE WHEN tot = 0 THEN 1 ELSE tot END AS tot1, CASE WHEN dig = 0 THEN 1 ELSE dig END AS dig1,
           CASE WHEN pers = 0 THEN 1 ELSE pers END AS pers1
    FROM t
)
SELECT client_id, "Month",
       100.0 * dig / tot1 AS Operations_digitales_porc, 100.0 * pers / tot1 AS Operations_in_person_porc,
       100.0 * b / tot1 AS Operations_Bank_porc, 100.0 * t / tot1 AS Operations_Terminal_porc,
       100.0 * h / tot1 AS Operations_HomeBanking_porc, 100.0 * m / tot1 AS Operations_Mobile_porc,
       100.0 * i / tot1 AS Operations_Ivr_porc, 100.0 * k / tot1 AS Operations_Telemarketer_porc,
       100.0 * a / tot1 AS Operations_ATM_porc,
       100.0 * b / pers1 AS Operations_Bank_P_porc, 100.0 * t / pers1 AS Operations_Terminal_P_porc,
       100.0 * h / dig1 AS Operations_HomeBanking_D_porc, 100.0 * m / dig1 AS Operations_Mobile_D_porc,
       100.0 * i / dig1 AS Operations_Ivr_D_porc, 100.0 * k / dig1 AS Operations_Telemarketer_D_porc,
       100.0 * a / pers1 AS Operations_ATM_P_porc
FROM d
