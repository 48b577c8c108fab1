-- prelude: activity
, t AS (
  SELECT CAMION_PATENTE AS patente, anio, cuatrimestre, count(*) AS viajes, CAST(sum(horas) AS BIGINT) AS horas,
         CAST(sum(coalesce(km, 0)) AS BIGINT) AS km
  FROM trips WHERE VIAJE_FECHA_FIN IS NOT NULL GROUP BY 1, 2, 3),
x AS (
  SELECT CAMION_PATENTE AS patente, CAST(year(TAREA_FECHA_FIN) AS INTEGER) AS anio,
         CAST(((month(TAREA_FECHA_FIN) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre,
         CAST(TAREA_FECHA_INICIO AS DATE) AS d0, CAST(TAREA_FECHA_FIN AS DATE) AS d1
  FROM execs WHERE TAREA_FECHA_FIN IS NOT NULL),
days AS (
  SELECT patente, anio, cuatrimestre, count(DISTINCT day) AS dias_taller
  FROM (SELECT patente, anio, cuatrimestre, unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS day
        FROM x WHERE d0 IS NOT NULL AND d0 <= d1)
  GROUP BY 1, 2, 3),
w AS (
  SELECT k.patente, k.anio, k.cuatrimestre, coalesce(days.dias_taller, 0) AS dias_taller
  FROM (SELECT DISTINCT patente, anio, cuatrimestre FROM x) k
  LEFT JOIN days ON days.patente = k.patente AND days.anio = k.anio AND days.cuatrimestre = k.cuatrimestre)
SELECT coalesce(t.patente, w.patente) AS patente, coalesce(t.anio, w.anio) AS anio,
       coalesce(t.cuatrimestre, w.cuatrimestre) AS cuatrimestre,
       coalesce(t.viajes, 0) AS viajes, coalesce(t.horas, 0) AS horas, coalesce(t.km, 0) AS km,
       CAST(coalesce(w.dias_taller, 0) AS BIGINT) AS dias_taller
FROM t FULL OUTER JOIN w ON t.patente = w.patente AND t.anio = w.anio AND t.cuatrimestre = w.cuatrimestre
