WITH claims AS (
  SELECT CHOFER_NRO_LEGAJO AS legajo, 'driver' AS tipo, CHOFER_NOMBRE AS a, CHOFER_APELLIDO AS b, CHOFER_DNI AS c,
         CHOFER_DIRECCION AS d, CHOFER_TELEFONO AS e, CHOFER_MAIL AS f, CHOFER_FECHA_NAC AS g, CHOFER_COSTO_HORA AS h
  FROM fleet_extract WHERE CHOFER_NRO_LEGAJO IS NOT NULL
  UNION ALL
  SELECT MECANICO_NRO_LEGAJO, 'mechanic', MECANICO_NOMBRE, MECANICO_APELLIDO, MECANICO_DNI, MECANICO_DIRECCION,
         MECANICO_TELEFONO, MECANICO_MAIL, MECANICO_FECHA_NAC, MECANICO_COSTO_HORA
  FROM fleet_extract WHERE MECANICO_NRO_LEGAJO IS NOT NULL),
conflicts AS (
  SELECT count(*) AS n FROM (SELECT legajo FROM (SELECT DISTINCT * FROM claims) GROUP BY legajo HAVING count(*) > 1))
SELECT 'trip_end_missing' AS rule,
       (SELECT count(*) FROM fleet_extract WHERE VIAJE_FECHA_INICIO IS NOT NULL AND VIAJE_FECHA_FIN IS NULL) AS violations
UNION ALL
SELECT 'task_end_missing', (SELECT count(*) FROM fleet_extract WHERE ORDEN_TRABAJO_FECHA IS NOT NULL
                                AND (TAREA_FECHA_INICIO IS NULL OR TAREA_FECHA_FIN IS NULL))
UNION ALL
SELECT 'text_too_long', (SELECT count(*) FROM fleet_extract WHERE
    length(CAMION_PATENTE) > 255 OR length(CAMION_NRO_CHASIS) > 255 OR length(CAMION_NRO_MOTOR) > 255
 OR length(MODELO_CAMION) > 255 OR length(MARCA_CAMION_MARCA) > 255 OR length(RECORRIDO_CIUDAD_ORIGEN) > 255
 OR length(RECORRIDO_CIUDAD_DESTINO) > 255 OR length(CHOFER_NOMBRE) > 255 OR length(CHOFER_APELLIDO) > 255
 OR length(CHOFER_DIRECCION) > 255 OR length(CHOFER_MAIL) > 255 OR length(PAQUETE_DESCRIPCION) > 255
 OR length(TALLER_NOMBRE) > 255 OR length(TALLER_DIRECCION) > 255 OR length(TALLER_CIUDAD) > 255
 OR length(TALLER_MAIL) > 255 OR length(ORDEN_TRABAJO_ESTADO) > 255 OR length(TAREA_DESCRIPCION) > 255
 OR length(TIPO_TAREA) > 255 OR length(MECANICO_NOMBRE) > 255 OR length(MECANICO_APELLIDO) > 255
 OR length(MECANICO_DIRECCION) > 255 OR length(MECANICO_MAIL) > 255 OR length(MATERIAL_COD) > 100
 OR length(MATERIAL_DESCRIPCION) > 255)
UNION ALL
SELECT 'employee_conflict', (SELECT n FROM conflicts)
