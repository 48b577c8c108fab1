-- prelude: activity
SELECT modelo, marca, count(*) AS viajes, CAST(sum(VIAJE_CONSUMO_COMBUSTIBLE) AS BIGINT) AS litros,
       CAST(sum(km) AS BIGINT) AS km,
       CASE WHEN sum(km) <> 0 THEN 100.0 * sum(VIAJE_CONSUMO_COMBUSTIBLE) / sum(km) END AS litros_100km
FROM trips WHERE VIAJE_CONSUMO_COMBUSTIBLE IS NOT NULL AND km IS NOT NULL
GROUP BY modelo, marca
