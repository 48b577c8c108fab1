-- prelude: activity
, fin AS (
  SELECT *, CAST(year(TAREA_FECHA_FIN) AS INTEGER) AS anio,
         CAST(((month(TAREA_FECHA_FIN) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre
  FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL),
spans AS (
  SELECT CAMION_PATENTE, anio, cuatrimestre,
         date_diff('day', CAST(min(TAREA_FECHA_INICIO) AS DATE), CAST(max(TAREA_FECHA_FIN) AS DATE)) AS span
  FROM fin GROUP BY ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, anio, cuatrimestre),
downtime AS (SELECT CAMION_PATENTE, anio, cuatrimestre, CAST(max(span) AS INTEGER) AS dias_sin_servicio
             FROM spans GROUP BY ALL)
SELECT f.anio, f.cuatrimestre, f.TALLER_MAIL AS taller_mail, f.TAREA_CODIGO AS tarea_id, f.CAMION_PATENTE AS patente,
       d.dias_sin_servicio,
       CAST(sum(f.costo_mano_obra) AS DECIMAL(18, 2)) AS costo_mano_obra,
       CAST(sum(f.costo_materiales) AS DECIMAL(18, 2)) AS costo_materiales,
       CAST(round(CAST(sum(f.estimado - f.dias) AS DECIMAL(38, 6)) / count(f.estimado - f.dias), 6) AS DECIMAL(18, 6))
         AS desvio_promedio,
       count(*) AS ejecuciones
FROM fin f LEFT JOIN downtime d ON d.CAMION_PATENTE = f.CAMION_PATENTE AND d.anio = f.anio AND d.cuatrimestre = f.cuatrimestre
GROUP BY f.anio, f.cuatrimestre, f.TALLER_MAIL, f.TAREA_CODIGO, f.CAMION_PATENTE, d.dias_sin_servicio
