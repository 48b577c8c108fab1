-- prelude: activity
SELECT TAREA_CODIGO AS tarea_id, count(*) AS ejecuciones, count(*) FILTER (WHERE dias > estimado) AS excedidas,
       CAST(count(*) FILTER (WHERE dias > estimado) AS DOUBLE) / count(*) AS share
FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL AND estimado IS NOT NULL
GROUP BY TAREA_CODIGO
