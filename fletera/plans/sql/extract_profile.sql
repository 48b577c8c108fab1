-- One row per extract column: nulls, distinct non-null values and text lengths.
SELECT 'CAMION_PATENTE' AS column_name, count(*) FILTER (WHERE CAMION_PATENTE IS NULL) AS nulls,
       count(DISTINCT CAMION_PATENTE) AS distinct_values, CAST(min(length(CAMION_PATENTE)) AS INTEGER) AS min_length, CAST(max(length(CAMION_PATENTE)) AS INTEGER) AS max_length FROM fleet_extract
UNION ALL
SELECT 'CAMION_NRO_CHASIS' AS column_name, count(*) FILTER (WHERE CAMION_NRO_CHASIS IS NULL) AS nulls,
       count(DISTINCT CAMION_NRO_CHASIS) AS distinct_values, CAST(min(length(CAMION_NRO_CHASIS)) AS INTEGER), CAST(max(length(CAMION_NRO_CHASIS)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CAMION_NRO_MOTOR' AS column_name, count(*) FILTER (WHERE CAMION_NRO_MOTOR IS NULL) AS nulls,
       count(DISTINCT CAMION_NRO_MOTOR) AS distinct_values, CAST(min(length(CAMION_NRO_MOTOR)) AS INTEGER), CAST(max(length(CAMION_NRO_MOTOR)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CAMION_FECHA_ALTA' AS column_name, count(*) FILTER (WHERE CAMION_FECHA_ALTA IS NULL) AS nulls,
       count(DISTINCT CAMION_FECHA_ALTA) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MODELO_CAMION' AS column_name, count(*) FILTER (WHERE MODELO_CAMION IS NULL) AS nulls,
       count(DISTINCT MODELO_CAMION) AS distinct_values, CAST(min(length(MODELO_CAMION)) AS INTEGER), CAST(max(length(MODELO_CAMION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MODELO_CAPACIDAD_TANQUE' AS column_name, count(*) FILTER (WHERE MODELO_CAPACIDAD_TANQUE IS NULL) AS nulls,
       count(DISTINCT MODELO_CAPACIDAD_TANQUE) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MODELO_CAPACIDAD_CARGA' AS column_name, count(*) FILTER (WHERE MODELO_CAPACIDAD_CARGA IS NULL) AS nulls,
       count(DISTINCT MODELO_CAPACIDAD_CARGA) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MODELO_VELOCIDAD_MAX' AS column_name, count(*) FILTER (WHERE MODELO_VELOCIDAD_MAX IS NULL) AS nulls,
       count(DISTINCT MODELO_VELOCIDAD_MAX) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MARCA_CAMION_MARCA' AS column_name, count(*) FILTER (WHERE MARCA_CAMION_MARCA IS NULL) AS nulls,
       count(DISTINCT MARCA_CAMION_MARCA) AS distinct_values, CAST(min(length(MARCA_CAMION_MARCA)) AS INTEGER), CAST(max(length(MARCA_CAMION_MARCA)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'RECORRIDO_CIUDAD_ORIGEN' AS column_name, count(*) FILTER (WHERE RECORRIDO_CIUDAD_ORIGEN IS NULL) AS nulls,
       count(DISTINCT RECORRIDO_CIUDAD_ORIGEN) AS distinct_values, CAST(min(length(RECORRIDO_CIUDAD_ORIGEN)) AS INTEGER), CAST(max(length(RECORRIDO_CIUDAD_ORIGEN)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'RECORRIDO_CIUDAD_DESTINO' AS column_name, count(*) FILTER (WHERE RECORRIDO_CIUDAD_DESTINO IS NULL) AS nulls,
       count(DISTINCT RECORRIDO_CIUDAD_DESTINO) AS distinct_values, CAST(min(length(RECORRIDO_CIUDAD_DESTINO)) AS INTEGER), CAST(max(length(RECORRIDO_CIUDAD_DESTINO)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'RECORRIDO_PRECIO' AS column_name, count(*) FILTER (WHERE RECORRIDO_PRECIO IS NULL) AS nulls,
       count(DISTINCT RECORRIDO_PRECIO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'RECORRIDO_KM' AS column_name, count(*) FILTER (WHERE RECORRIDO_KM IS NULL) AS nulls,
       count(DISTINCT RECORRIDO_KM) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_NRO_LEGAJO' AS column_name, count(*) FILTER (WHERE CHOFER_NRO_LEGAJO IS NULL) AS nulls,
       count(DISTINCT CHOFER_NRO_LEGAJO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_NOMBRE' AS column_name, count(*) FILTER (WHERE CHOFER_NOMBRE IS NULL) AS nulls,
       count(DISTINCT CHOFER_NOMBRE) AS distinct_values, CAST(min(length(CHOFER_NOMBRE)) AS INTEGER), CAST(max(length(CHOFER_NOMBRE)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_APELLIDO' AS column_name, count(*) FILTER (WHERE CHOFER_APELLIDO IS NULL) AS nulls,
       count(DISTINCT CHOFER_APELLIDO) AS distinct_values, CAST(min(length(CHOFER_APELLIDO)) AS INTEGER), CAST(max(length(CHOFER_APELLIDO)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_DNI' AS column_name, count(*) FILTER (WHERE CHOFER_DNI IS NULL) AS nulls,
       count(DISTINCT CHOFER_DNI) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_DIRECCION' AS column_name, count(*) FILTER (WHERE CHOFER_DIRECCION IS NULL) AS nulls,
       count(DISTINCT CHOFER_DIRECCION) AS distinct_values, CAST(min(length(CHOFER_DIRECCION)) AS INTEGER), CAST(max(length(CHOFER_DIRECCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_TELEFONO' AS column_name, count(*) FILTER (WHERE CHOFER_TELEFONO IS NULL) AS nulls,
       count(DISTINCT CHOFER_TELEFONO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_MAIL' AS column_name, count(*) FILTER (WHERE CHOFER_MAIL IS NULL) AS nulls,
       count(DISTINCT CHOFER_MAIL) AS distinct_values, CAST(min(length(CHOFER_MAIL)) AS INTEGER), CAST(max(length(CHOFER_MAIL)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_FECHA_NAC' AS column_name, count(*) FILTER (WHERE CHOFER_FECHA_NAC IS NULL) AS nulls,
       count(DISTINCT CHOFER_FECHA_NAC) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'CHOFER_COSTO_HORA' AS column_name, count(*) FILTER (WHERE CHOFER_COSTO_HORA IS NULL) AS nulls,
       count(DISTINCT CHOFER_COSTO_HORA) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'VIAJE_FECHA_INICIO' AS column_name, count(*) FILTER (WHERE VIAJE_FECHA_INICIO IS NULL) AS nulls,
       count(DISTINCT VIAJE_FECHA_INICIO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'VIAJE_FECHA_FIN' AS column_name, count(*) FILTER (WHERE VIAJE_FECHA_FIN IS NULL) AS nulls,
       count(DISTINCT VIAJE_FECHA_FIN) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'VIAJE_CONSUMO_COMBUSTIBLE' AS column_name, count(*) FILTER (WHERE VIAJE_CONSUMO_COMBUSTIBLE IS NULL) AS nulls,
       count(DISTINCT VIAJE_CONSUMO_COMBUSTIBLE) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_DESCRIPCION' AS column_name, count(*) FILTER (WHERE PAQUETE_DESCRIPCION IS NULL) AS nulls,
       count(DISTINCT PAQUETE_DESCRIPCION) AS distinct_values, CAST(min(length(PAQUETE_DESCRIPCION)) AS INTEGER), CAST(max(length(PAQUETE_DESCRIPCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_PESO_MAX' AS column_name, count(*) FILTER (WHERE PAQUETE_PESO_MAX IS NULL) AS nulls,
       count(DISTINCT PAQUETE_PESO_MAX) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_ALTO_MAX' AS column_name, count(*) FILTER (WHERE PAQUETE_ALTO_MAX IS NULL) AS nulls,
       count(DISTINCT PAQUETE_ALTO_MAX) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_ANCHO_MAX' AS column_name, count(*) FILTER (WHERE PAQUETE_ANCHO_MAX IS NULL) AS nulls,
       count(DISTINCT PAQUETE_ANCHO_MAX) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_LARGO_MAX' AS column_name, count(*) FILTER (WHERE PAQUETE_LARGO_MAX IS NULL) AS nulls,
       count(DISTINCT PAQUETE_LARGO_MAX) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_PRECIO' AS column_name, count(*) FILTER (WHERE PAQUETE_PRECIO IS NULL) AS nulls,
       count(DISTINCT PAQUETE_PRECIO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'PAQUETE_CANTIDAD' AS column_name, count(*) FILTER (WHERE PAQUETE_CANTIDAD IS NULL) AS nulls,
       count(DISTINCT PAQUETE_CANTIDAD) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TALLER_NOMBRE' AS column_name, count(*) FILTER (WHERE TALLER_NOMBRE IS NULL) AS nulls,
       count(DISTINCT TALLER_NOMBRE) AS distinct_values, CAST(min(length(TALLER_NOMBRE)) AS INTEGER), CAST(max(length(TALLER_NOMBRE)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TALLER_DIRECCION' AS column_name, count(*) FILTER (WHERE TALLER_DIRECCION IS NULL) AS nulls,
       count(DISTINCT TALLER_DIRECCION) AS distinct_values, CAST(min(length(TALLER_DIRECCION)) AS INTEGER), CAST(max(length(TALLER_DIRECCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TALLER_CIUDAD' AS column_name, count(*) FILTER (WHERE TALLER_CIUDAD IS NULL) AS nulls,
       count(DISTINCT TALLER_CIUDAD) AS distinct_values, CAST(min(length(TALLER_CIUDAD)) AS INTEGER), CAST(max(length(TALLER_CIUDAD)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TALLER_MAIL' AS column_name, count(*) FILTER (WHERE TALLER_MAIL IS NULL) AS nulls,
       count(DISTINCT TALLER_MAIL) AS distinct_values, CAST(min(length(TALLER_MAIL)) AS INTEGER), CAST(max(length(TALLER_MAIL)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TALLER_TELEFONO' AS column_name, count(*) FILTER (WHERE TALLER_TELEFONO IS NULL) AS nulls,
       count(DISTINCT TALLER_TELEFONO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'ORDEN_TRABAJO_FECHA' AS column_name, count(*) FILTER (WHERE ORDEN_TRABAJO_FECHA IS NULL) AS nulls,
       count(DISTINCT ORDEN_TRABAJO_FECHA) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'ORDEN_TRABAJO_ESTADO' AS column_name, count(*) FILTER (WHERE ORDEN_TRABAJO_ESTADO IS NULL) AS nulls,
       count(DISTINCT ORDEN_TRABAJO_ESTADO) AS distinct_values, CAST(min(length(ORDEN_TRABAJO_ESTADO)) AS INTEGER), CAST(max(length(ORDEN_TRABAJO_ESTADO)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_CODIGO' AS column_name, count(*) FILTER (WHERE TAREA_CODIGO IS NULL) AS nulls,
       count(DISTINCT TAREA_CODIGO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_DESCRIPCION' AS column_name, count(*) FILTER (WHERE TAREA_DESCRIPCION IS NULL) AS nulls,
       count(DISTINCT TAREA_DESCRIPCION) AS distinct_values, CAST(min(length(TAREA_DESCRIPCION)) AS INTEGER), CAST(max(length(TAREA_DESCRIPCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_TIEMPO_ESTIMADO' AS column_name, count(*) FILTER (WHERE TAREA_TIEMPO_ESTIMADO IS NULL) AS nulls,
       count(DISTINCT TAREA_TIEMPO_ESTIMADO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TIPO_TAREA' AS column_name, count(*) FILTER (WHERE TIPO_TAREA IS NULL) AS nulls,
       count(DISTINCT TIPO_TAREA) AS distinct_values, CAST(min(length(TIPO_TAREA)) AS INTEGER), CAST(max(length(TIPO_TAREA)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_FECHA_INICIO_PLANIFICADO' AS column_name, count(*) FILTER (WHERE TAREA_FECHA_INICIO_PLANIFICADO IS NULL) AS nulls,
       count(DISTINCT TAREA_FECHA_INICIO_PLANIFICADO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_FECHA_INICIO' AS column_name, count(*) FILTER (WHERE TAREA_FECHA_INICIO IS NULL) AS nulls,
       count(DISTINCT TAREA_FECHA_INICIO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'TAREA_FECHA_FIN' AS column_name, count(*) FILTER (WHERE TAREA_FECHA_FIN IS NULL) AS nulls,
       count(DISTINCT TAREA_FECHA_FIN) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_NRO_LEGAJO' AS column_name, count(*) FILTER (WHERE MECANICO_NRO_LEGAJO IS NULL) AS nulls,
       count(DISTINCT MECANICO_NRO_LEGAJO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_NOMBRE' AS column_name, count(*) FILTER (WHERE MECANICO_NOMBRE IS NULL) AS nulls,
       count(DISTINCT MECANICO_NOMBRE) AS distinct_values, CAST(min(length(MECANICO_NOMBRE)) AS INTEGER), CAST(max(length(MECANICO_NOMBRE)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_APELLIDO' AS column_name, count(*) FILTER (WHERE MECANICO_APELLIDO IS NULL) AS nulls,
       count(DISTINCT MECANICO_APELLIDO) AS distinct_values, CAST(min(length(MECANICO_APELLIDO)) AS INTEGER), CAST(max(length(MECANICO_APELLIDO)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_DNI' AS column_name, count(*) FILTER (WHERE MECANICO_DNI IS NULL) AS nulls,
       count(DISTINCT MECANICO_DNI) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_DIRECCION' AS column_name, count(*) FILTER (WHERE MECANICO_DIRECCION IS NULL) AS nulls,
       count(DISTINCT MECANICO_DIRECCION) AS distinct_values, CAST(min(length(MECANICO_DIRECCION)) AS INTEGER), CAST(max(length(MECANICO_DIRECCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_TELEFONO' AS column_name, count(*) FILTER (WHERE MECANICO_TELEFONO IS NULL) AS nulls,
       count(DISTINCT MECANICO_TELEFONO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_MAIL' AS column_name, count(*) FILTER (WHERE MECANICO_MAIL IS NULL) AS nulls,
       count(DISTINCT MECANICO_MAIL) AS distinct_values, CAST(min(length(MECANICO_MAIL)) AS INTEGER), CAST(max(length(MECANICO_MAIL)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_FECHA_NAC' AS column_name, count(*) FILTER (WHERE MECANICO_FECHA_NAC IS NULL) AS nulls,
       count(DISTINCT MECANICO_FECHA_NAC) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MECANICO_COSTO_HORA' AS column_name, count(*) FILTER (WHERE MECANICO_COSTO_HORA IS NULL) AS nulls,
       count(DISTINCT MECANICO_COSTO_HORA) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MATERIAL_COD' AS column_name, count(*) FILTER (WHERE MATERIAL_COD IS NULL) AS nulls,
       count(DISTINCT MATERIAL_COD) AS distinct_values, CAST(min(length(MATERIAL_COD)) AS INTEGER), CAST(max(length(MATERIAL_COD)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MATERIAL_DESCRIPCION' AS column_name, count(*) FILTER (WHERE MATERIAL_DESCRIPCION IS NULL) AS nulls,
       count(DISTINCT MATERIAL_DESCRIPCION) AS distinct_values, CAST(min(length(MATERIAL_DESCRIPCION)) AS INTEGER), CAST(max(length(MATERIAL_DESCRIPCION)) AS INTEGER) FROM fleet_extract
UNION ALL
SELECT 'MATERIAL_PRECIO' AS column_name, count(*) FILTER (WHERE MATERIAL_PRECIO IS NULL) AS nulls,
       count(DISTINCT MATERIAL_PRECIO) AS distinct_values, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM fleet_extract
