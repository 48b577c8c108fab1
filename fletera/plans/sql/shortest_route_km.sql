WITH RECURSIVE
e AS (
  SELECT RECORRIDO_CIUDAD_ORIGEN AS o, RECORRIDO_CIUDAD_DESTINO AS d, min(CAST(RECORRIDO_KM AS BIGINT)) AS w
  FROM fleet_extract
  WHERE RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL AND RECORRIDO_KM IS NOT NULL
    AND RECORRIDO_CIUDAD_ORIGEN <> RECORRIDO_CIUDAD_DESTINO
  GROUP BY 1, 2),
sp(origen, destino, km_min, tramos) USING KEY (origen, destino) AS (
  SELECT o, d, w, 1 FROM e
  UNION
  SELECT origen, destino, km_min, tramos FROM (
    SELECT s.origen, e.d AS destino, s.km_min + e.w AS km_min, s.tramos + 1 AS tramos
    FROM sp s JOIN e ON e.o = s.destino
    LEFT JOIN recurring.sp cur ON cur.origen = s.origen AND cur.destino = e.d
    WHERE s.origen <> e.d
      AND (cur.km_min IS NULL OR s.km_min + e.w < cur.km_min
           OR (s.km_min + e.w = cur.km_min AND s.tramos + 1 < cur.tramos))
    QUALIFY row_number() OVER (PARTITION BY s.origen, e.d ORDER BY s.km_min + e.w, s.tramos + 1) = 1))
SELECT origen, destino, km_min, CAST(tramos AS INTEGER) AS tramos FROM sp
