-- prelude: activity
SELECT CHOFER_NRO_LEGAJO AS chofer_legajo, count(*) AS viajes, CAST(sum(horas) AS BIGINT) AS horas,
       CAST(sum(coalesce(km, 0)) AS BIGINT) AS km, CAST(sum(costo_chofer) AS DECIMAL(18, 2)) AS costo,
       min(VIAJE_FECHA_INICIO) AS primer_viaje, max(VIAJE_FECHA_INICIO) AS ultimo_viaje
FROM trips WHERE VIAJE_FECHA_FIN IS NOT NULL AND CHOFER_NRO_LEGAJO IS NOT NULL
GROUP BY CHOFER_NRO_LEGAJO
