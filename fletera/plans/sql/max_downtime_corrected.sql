-- prelude: activity
, fin AS (
  SELECT *, CAST(year(TAREA_FECHA_FIN) AS INTEGER) AS anio,
         CAST(((month(TAREA_FECHA_FIN) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre
  FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL),
spans AS (
  SELECT CAMION_PATENTE, anio, cuatrimestre,
         date_diff('day', CAST(min(TAREA_FECHA_INICIO) AS DATE), CAST(max(TAREA_FECHA_FIN) AS DATE)) AS span
  FROM fin GROUP BY ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, anio, cuatrimestre)
SELECT CAMION_PATENTE AS patente, anio, cuatrimestre, CAST(max(span) AS INTEGER) AS max_dias
FROM spans GROUP BY CAMION_PATENTE, anio, cuatrimestre
