SELECT anio, cuatrimestre, make_date(anio, (q - 1) * 4 + 1, 1) AS first_day, last_day(make_date(anio, q * 4, 1)) AS last_day
FROM (SELECT DISTINCT CAST(year(t) AS INTEGER) AS anio, CAST(((month(t) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre,
             CAST(((month(t) - 1) // 4) + 1 AS INTEGER) AS q
      FROM (SELECT VIAJE_FECHA_INICIO AS t FROM fleet_extract UNION ALL SELECT VIAJE_FECHA_FIN FROM fleet_extract
            UNION ALL SELECT TAREA_FECHA_FIN FROM fleet_extract) WHERE t IS NOT NULL)
