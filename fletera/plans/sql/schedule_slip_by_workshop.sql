-- prelude: activity
SELECT TALLER_MAIL AS taller_mail, CAST(year(TAREA_FECHA_INICIO_PLANIFICADO) AS INTEGER) AS anio, count(*) AS ejecuciones,
       avg(date_diff('day', CAST(TAREA_FECHA_INICIO_PLANIFICADO AS DATE), CAST(TAREA_FECHA_INICIO AS DATE))) AS slip_medio,
       count(*) FILTER (WHERE date_diff('day', CAST(TAREA_FECHA_INICIO_PLANIFICADO AS DATE), CAST(TAREA_FECHA_INICIO AS DATE)) > 0)
         AS tarde
FROM execs WHERE TAREA_FECHA_INICIO_PLANIFICADO IS NOT NULL AND TAREA_FECHA_INICIO IS NOT NULL
GROUP BY 1, 2
