WITH executions AS (
  SELECT DISTINCT ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO, MECANICO_NRO_LEGAJO,
    TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO AS a, TAREA_FECHA_FIN AS b
  FROM fleet_extract
  WHERE ORDEN_TRABAJO_FECHA IS NOT NULL AND TALLER_MAIL IS NOT NULL AND TAREA_FECHA_INICIO <= TAREA_FECHA_FIN
), beginnings AS (
  SELECT make_timestamp(y, 4 * q + 1, 1, 0, 0, 0) AS t FROM range(2000, 2040) AS years(y), range(0, 3) AS terms(q)
), moments AS (
  SELECT TALLER_MAIL AS taller_mail, a AS t FROM executions
  UNION
  SELECT TALLER_MAIL, t FROM executions JOIN beginnings ON a < t AND t <= b
), loads AS (
  SELECT m.taller_mail, m.t, count(*) AS n
  FROM moments m JOIN executions e ON e.TALLER_MAIL = m.taller_mail AND e.a <= m.t AND m.t <= e.b
  GROUP BY ALL
)
SELECT taller_mail, year(t)::int AS anio, ((month(t) - 1) // 4 + 1) || 'Q' AS cuatrimestre, n AS maximo, t AS momento
FROM loads
QUALIFY row_number() OVER (PARTITION BY taller_mail, year(t), (month(t) - 1) // 4 ORDER BY n DESC, t) = 1
