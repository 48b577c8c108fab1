SELECT RECORRIDO_CIUDAD_ORIGEN AS ciudad_origen, RECORRIDO_CIUDAD_DESTINO AS ciudad_destino,
       PAQUETE_DESCRIPCION AS paquete, CAST(year(VIAJE_FECHA_INICIO) AS INTEGER) AS anio,
       CAST(sum(coalesce(PAQUETE_CANTIDAD, 0)) AS BIGINT) AS unidades,
       CAST(sum(coalesce(PAQUETE_CANTIDAD * PAQUETE_PRECIO, 0)) AS DECIMAL(18, 2)) AS ingreso
FROM fleet_extract
WHERE RECORRIDO_CIUDAD_ORIGEN IS NOT NULL AND RECORRIDO_CIUDAD_DESTINO IS NOT NULL
  AND VIAJE_FECHA_INICIO IS NOT NULL AND PAQUETE_DESCRIPCION IS NOT NULL
GROUP BY 1, 2, 3, 4
