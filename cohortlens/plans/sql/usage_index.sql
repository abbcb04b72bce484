-- uses: panel_views, composite_views
SELECT client_id,
       sd + sm + st + so + sp + sq + coalesce(CAST(pers_porc_max > 0 AS DOUBLE), 0.0)
         + coalesce(CAST(aut_max > 0 AS DOUBLE), 0.0) + coalesce(CAST(tas_max > 0 AS DOUBLE), 0.0) AS SUMATORIA_USOS
FROM scaled
