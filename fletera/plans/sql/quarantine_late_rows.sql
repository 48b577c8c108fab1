WITH
claims_main AS (
  SELECT CHOFER_NRO_LEGAJO AS legajo, struct_pack(tipo := 'driver', a := CHOFER_NOMBRE, b := CHOFER_APELLIDO,
         c := CHOFER_DNI, d := CHOFER_DIRECCION, e := CHOFER_TELEFONO, f := CHOFER_MAIL, g := CHOFER_FECHA_NAC,
         h := CHOFER_COSTO_HORA) AS t
  FROM fleet_extract WHERE CHOFER_NRO_LEGAJO IS NOT NULL
  UNION ALL
  SELECT MECANICO_NRO_LEGAJO, struct_pack(tipo := 'mechanic', a := MECANICO_NOMBRE, b := MECANICO_APELLIDO,
         c := MECANICO_DNI, d := MECANICO_DIRECCION, e := MECANICO_TELEFONO, f := MECANICO_MAIL,
         g := MECANICO_FECHA_NAC, h := MECANICO_COSTO_HORA)
  FROM fleet_extract WHERE MECANICO_NRO_LEGAJO IS NOT NULL),
claims_late AS (
  SELECT CHOFER_NRO_LEGAJO AS legajo, struct_pack(tipo := 'driver', a := CHOFER_NOMBRE, b := CHOFER_APELLIDO,
         c := CHOFER_DNI, d := CHOFER_DIRECCION, e := CHOFER_TELEFONO, f := CHOFER_MAIL, g := CHOFER_FECHA_NAC,
         h := CHOFER_COSTO_HORA) AS t
  FROM fleet_extract_late WHERE CHOFER_NRO_LEGAJO IS NOT NULL
  UNION ALL
  SELECT MECANICO_NRO_LEGAJO, struct_pack(tipo := 'mechanic', a := MECANICO_NOMBRE, b := MECANICO_APELLIDO,
         c := MECANICO_DNI, d := MECANICO_DIRECCION, e := MECANICO_TELEFONO, f := MECANICO_MAIL,
         g := MECANICO_FECHA_NAC, h := MECANICO_COSTO_HORA)
  FROM fleet_extract_late WHERE MECANICO_NRO_LEGAJO IS NOT NULL),
known AS (SELECT DISTINCT legajo FROM claims_main),
known_t AS (SELECT DISTINCT legajo, t FROM claims_main),
late_conflict AS (SELECT legajo, count(DISTINCT t) > 1 AS bad FROM claims_late GROUP BY legajo),
rows AS (
  SELECT l.*,
         CASE WHEN l.CHOFER_NRO_LEGAJO IS NULL THEN false
              WHEN kd.legajo IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM known_t k WHERE k.legajo = l.CHOFER_NRO_LEGAJO
                   AND k.t IS NOT DISTINCT FROM struct_pack(tipo := 'driver', a := l.CHOFER_NOMBRE, b := l.CHOFER_APELLIDO,
                   c := l.CHOFER_DNI, d := l.CHOFER_DIRECCION, e := l.CHOFER_TELEFONO, f := l.CHOFER_MAIL,
                   g := l.CHOFER_FECHA_NAC, h := l.CHOFER_COSTO_HORA))
              ELSE coalesce(cd.bad, false) END AS d_bad,
         CASE WHEN l.MECANICO_NRO_LEGAJO IS NULL THEN false
              WHEN km.legajo IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM known_t k WHERE k.legajo = l.MECANICO_NRO_LEGAJO
                   AND k.t IS NOT DISTINCT FROM struct_pack(tipo := 'mechanic', a := l.MECANICO_NOMBRE,
                   b := l.MECANICO_APELLIDO, c := l.MECANICO_DNI, d := l.MECANICO_DIRECCION, e := l.MECANICO_TELEFONO,
                   f := l.MECANICO_MAIL, g := l.MECANICO_FECHA_NAC, h := l.MECANICO_COSTO_HORA))
              ELSE coalesce(cm.bad, false) END AS m_bad
  FROM fleet_extract_late l
  LEFT JOIN known kd ON kd.legajo = l.CHOFER_NRO_LEGAJO
  LEFT JOIN late_conflict cd ON cd.legajo = l.CHOFER_NRO_LEGAJO
  LEFT JOIN known km ON km.legajo = l.MECANICO_NRO_LEGAJO
  LEFT JOIN late_conflict cm ON cm.legajo = l.MECANICO_NRO_LEGAJO),
reasoned AS (
  SELECT * EXCLUDE (d_bad, m_bad),
         CASE WHEN VIAJE_FECHA_INICIO IS NOT NULL AND VIAJE_FECHA_FIN IS NULL THEN 'trip_end_missing'
              WHEN ORDEN_TRABAJO_FECHA IS NOT NULL AND (TAREA_FECHA_INICIO IS NULL OR TAREA_FECHA_FIN IS NULL)
                THEN 'task_end_missing'
              WHEN length(CAMION_PATENTE) > 255 OR length(CAMION_NRO_CHASIS) > 255 OR length(CAMION_NRO_MOTOR) > 255
                OR length(MODELO_CAMION) > 255 OR length(MARCA_CAMION_MARCA) > 255
                OR length(RECORRIDO_CIUDAD_ORIGEN) > 255 OR length(RECORRIDO_CIUDAD_DESTINO) > 255
                OR length(CHOFER_NOMBRE) > 255 OR length(CHOFER_APELLIDO) > 255 OR length(CHOFER_DIRECCION) > 255
                OR length(CHOFER_MAIL) > 255 OR length(PAQUETE_DESCRIPCION) > 255 OR length(TALLER_NOMBRE) > 255
                OR length(TALLER_DIRECCION) > 255 OR length(TALLER_CIUDAD) > 255 OR length(TALLER_MAIL) > 255
                OR length(ORDEN_TRABAJO_ESTADO) > 255 OR length(TAREA_DESCRIPCION) > 255 OR length(TIPO_TAREA) > 255
                OR length(MECANICO_NOMBRE) > 255 OR length(MECANICO_APELLIDO) > 255
                OR length(MECANICO_DIRECCION) > 255 OR length(MECANICO_MAIL) > 255 OR length(MATERIAL_COD) > 100
                OR length(MATERIAL_DESCRIPCION) > 255 THEN 'text_too_long'
              WHEN d_bad OR m_bad THEN 'employee_conflict' END AS reason
  FROM rows)
SELECT * FROM reasoned WHERE reason IS NOT NULL
