WITH RECURSIVE
e AS (
  SELECT DISTINCT RECORRIDO_CIUDAD_ORIGEN AS a, RECORRIDO_CIUDAD_DESTINO AS b FROM fleet_extract
  WHERE RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL
  UNION
  SELECT DISTINCT RECORRIDO_CIUDAD_DESTINO, RECORRIDO_CIUDAD_ORIGEN FROM fleet_extract
  WHERE RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL),
reach(a, b) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b)
SELECT a AS ciudad, min(b) AS red FROM reach GROUP BY a
