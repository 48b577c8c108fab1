-- prelude: activity
SELECT MECANICO_NRO_LEGAJO AS mecanico_legajo, CAST(year(TAREA_FECHA_FIN) AS INTEGER) AS anio, count(*) AS ejecuciones,
       CAST(sum(dias) AS BIGINT) AS dias, CAST(sum(costo_mano_obra) AS DECIMAL(18, 2)) AS costo
FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL AND MECANICO_NRO_LEGAJO IS NOT NULL
GROUP BY 1, 2
