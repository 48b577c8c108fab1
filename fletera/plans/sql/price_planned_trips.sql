WITH prices AS (
  SELECT RECORRIDO_CIUDAD_ORIGEN AS origen, RECORRIDO_CIUDAD_DESTINO AS destino, VIAJE_FECHA_INICIO AS inicio, max(RECORRIDO_PRECIO) AS precio
  FROM fleet_extract
  WHERE RECORRIDO_PRECIO IS NOT NULL AND VIAJE_FECHA_INICIO IS NOT NULL
  GROUP BY ALL
)
SELECT p.trip_id, q.precio, q.inicio AS precio_fecha
FROM planned_trips p
ASOF LEFT JOIN prices q ON p.origin_city = q.origen AND p.destination_city = q.destino AND p.planned_start >= q.inicio
