WITH s AS (
  SELECT DISTINCT CAMION_PATENTE AS patente, TIPO_TAREA AS tipo_tarea, TAREA_FECHA_FIN AS fecha_servicio
  FROM fleet_extract WHERE ORDEN_TRABAJO_FECHA IS NOT NULL AND TIPO_TAREA IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL),
p AS (SELECT *, lag(fecha_servicio) OVER (PARTITION BY patente, tipo_tarea ORDER BY fecha_servicio) AS antes FROM s),
t AS (
  SELECT CAMION_PATENTE AS plate, VIAJE_FECHA_INICIO AS start, coalesce(max(RECORRIDO_KM), 0) AS trip_km
  FROM fleet_extract WHERE VIAJE_FECHA_INICIO IS NOT NULL
  GROUP BY VIAJE_FECHA_INICIO, VIAJE_FECHA_FIN, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO, CHOFER_NRO_LEGAJO,
           RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO, CAMION_PATENTE)
SELECT patente, tipo_tarea, fecha_servicio, CAST(date_diff('day', antes, fecha_servicio) AS INTEGER) AS dias,
       CASE WHEN antes IS NOT NULL THEN count(start) END AS viajes,
       CASE WHEN antes IS NOT NULL THEN CAST(coalesce(sum(trip_km), 0) AS BIGINT) END AS km
FROM p LEFT JOIN t ON plate = patente AND start >= antes AND start < fecha_servicio
GROUP BY patente, tipo_tarea, fecha_servicio, antes
