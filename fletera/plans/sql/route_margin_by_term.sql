-- prelude: activity
SELECT anio, cuatrimestre, RECORRIDO_CIUDAD_ORIGEN AS ciudad_origen, RECORRIDO_CIUDAD_DESTINO AS ciudad_destino,
       count(*) AS viajes, CAST(sum(facturacion) AS DECIMAL(18, 2)) AS facturacion,
       CAST(sum(costo_chofer) AS DECIMAL(18, 2)) AS costo_chofer,
       CAST(sum(costo_combustible) AS DECIMAL(18, 2)) AS costo_combustible,
       CAST(sum(facturacion) - sum(costo_chofer) - sum(costo_combustible) AS DECIMAL(18, 2)) AS margen
FROM trips WHERE VIAJE_FECHA_FIN IS NOT NULL
GROUP BY anio, cuatrimestre, RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO
