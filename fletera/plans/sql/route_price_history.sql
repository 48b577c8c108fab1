WITH priced AS (
  SELECT * FROM fleet_extract
  WHERE RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL AND RECORRIDO_PRECIO IS NOT NULL),
periods AS (
  SELECT RECORRIDO_CIUDAD_ORIGEN AS o, RECORRIDO_CIUDAD_DESTINO AS d, RECORRIDO_PRECIO AS p,
         min(VIAJE_FECHA_INICIO) AS first_start, max(VIAJE_FECHA_INICIO) AS last_start
  FROM priced GROUP BY 1, 2, 3),
trips AS (
  SELECT RECORRIDO_CIUDAD_ORIGEN AS o, RECORRIDO_CIUDAD_DESTINO AS d, RECORRIDO_PRECIO AS p, count(*) AS n
  FROM (SELECT DISTINCT VIAJE_FECHA_INICIO, VIAJE_FECHA_FIN, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO,
               CHOFER_NRO_LEGAJO, RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO, CAMION_PATENTE
        FROM priced WHERE VIAJE_FECHA_INICIO IS NOT NULL)
  GROUP BY 1, 2, 3)
SELECT p.o AS ciudad_origen, p.d AS ciudad_destino, p.p AS precio, coalesce(t.n, 0) AS trips, p.first_start, p.last_start,
       CAST(row_number() OVER (PARTITION BY p.o, p.d ORDER BY p.first_start ASC NULLS LAST, p.p ASC) AS INTEGER) AS version
FROM periods p LEFT JOIN trips t ON t.o = p.o AND t.d = p.d AND t.p = p.p
