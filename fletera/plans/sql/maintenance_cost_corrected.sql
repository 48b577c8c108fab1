-- prelude: activity
SELECT CAMION_PATENTE AS patente, CAST(year(TAREA_FECHA_FIN) AS INTEGER) AS anio,
       CAST(((month(TAREA_FECHA_FIN) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre, TALLER_MAIL AS taller_mail,
       CAST(coalesce(sum(costo_mano_obra), 0) + coalesce(sum(costo_materiales), 0) AS DECIMAL(18, 2)) AS costo
FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL
GROUP BY 1, 2, 3, 4
