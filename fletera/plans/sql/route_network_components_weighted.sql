WITH RECURSIVE
trips AS (
  SELECT DISTINCT VIAJE_FECHA_INICIO AS s, VIAJE_FECHA_FIN, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO,
    CHOFER_NRO_LEGAJO, CAMION_PATENTE, RECORRIDO_CIUDAD_ORIGEN AS a, RECORRIDO_CIUDAD_DESTINO AS b
  FROM fleet_extract
  WHERE VIAJE_FECHA_INICIO IS NOT NULL AND RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL),
e AS (SELECT year(s) AS anio, a, b FROM trips UNION SELECT year(s), b, a FROM trips),
reach(anio, a, b) AS (
  SELECT anio, a, a FROM e
  UNION
  SELECT r.anio, r.a, e.b FROM reach r JOIN e ON e.anio = r.anio AND e.a = r.b),
groups AS (SELECT anio, a AS ciudad, min(b) AS red FROM reach GROUP BY anio, a),
totals AS (
  SELECT g.anio, g.red, count(*) AS viajes FROM trips t JOIN groups g ON g.anio = year(t.s) AND g.ciudad = t.a GROUP BY g.anio, g.red)
SELECT anio, ciudad, red, viajes FROM groups JOIN totals USING (anio, red)
