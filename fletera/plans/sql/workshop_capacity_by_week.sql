WITH e AS (
  SELECT DISTINCT ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO, MECANICO_NRO_LEGAJO,
         TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO AS s, TAREA_FECHA_FIN AS f
  FROM fleet_extract WHERE ORDEN_TRABAJO_FECHA IS NOT NULL AND TALLER_MAIL IS NOT NULL AND TAREA_FECHA_INICIO <= TAREA_FECHA_FIN),
w AS (
  SELECT DISTINCT CAST(d AS DATE) AS semana
  FROM (SELECT unnest(generate_series(date_trunc('week', min(s)), max(f), INTERVAL 7 DAY)) AS d FROM e))
SELECT TALLER_MAIL AS taller_mail, semana, count(*) AS ejecuciones, count(DISTINCT MECANICO_NRO_LEGAJO) AS mecanicos
FROM e JOIN w ON s < semana + INTERVAL 7 DAY AND f >= semana GROUP BY ALL
