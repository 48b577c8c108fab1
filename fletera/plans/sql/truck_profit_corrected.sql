-- prelude: activity
, t AS (
  SELECT CAMION_PATENTE AS patente, sum(facturacion) AS ingresos, coalesce(sum(costo_chofer), 0) + coalesce(sum(costo_combustible), 0) AS costos
  FROM trips WHERE VIAJE_FECHA_FIN IS NOT NULL GROUP BY 1),
mt AS (
  SELECT CAMION_PATENTE AS patente, coalesce(sum(costo_mano_obra), 0) + coalesce(sum(costo_materiales), 0) AS costos
  FROM execs WHERE TAREA_FECHA_INICIO IS NOT NULL AND TAREA_FECHA_FIN IS NOT NULL GROUP BY 1)
SELECT coalesce(t.patente, mt.patente) AS patente,
       CAST(coalesce(t.ingresos, 0) AS DECIMAL(18, 2)) AS ingresos,
       CAST(coalesce(t.costos, 0) + coalesce(mt.costos, 0) AS DECIMAL(18, 2)) AS costos,
       CAST(coalesce(t.ingresos, 0) - coalesce(t.costos, 0) - coalesce(mt.costos, 0) AS DECIMAL(18, 2)) AS ganancia
FROM t FULL OUTER JOIN mt ON t.patente = mt.patente
