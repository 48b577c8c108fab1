SELECT CAMION_PATENTE AS patente, count(*) AS filas_aprox
FROM fleet_extract GROUP BY CAMION_PATENTE
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM fleet_extract)
