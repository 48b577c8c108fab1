WITH t AS (
  SELECT DISTINCT VIAJE_FECHA_INICIO AS s, VIAJE_FECHA_FIN AS e, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO,
         CHOFER_NRO_LEGAJO, RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO, CAMION_PATENTE AS patente
  FROM fleet_extract WHERE VIAJE_FECHA_INICIO IS NOT NULL AND VIAJE_FECHA_FIN IS NOT NULL),
n AS (SELECT row_number() OVER () AS k, * FROM t)
SELECT a.patente, count(*) AS trips,
       CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM n b WHERE b.patente = a.patente AND b.k <> a.k AND b.s < a.e AND a.s < b.e)
                     THEN 1 ELSE 0 END) AS BIGINT) AS overlapping
FROM n a GROUP BY a.patente
