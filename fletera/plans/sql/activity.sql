-- Trips and task executions identified by their tuples, as DuckDB common
-- table expressions over the views fleet_extract and task_material_usage.
WITH
trip_rows AS MATERIALIZED (
  SELECT VIAJE_FECHA_INICIO, VIAJE_FECHA_FIN, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO, CHOFER_NRO_LEGAJO,
         RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO, CAMION_PATENTE,
         coalesce(sum(CASE WHEN PAQUETE_DESCRIPCION IS NOT NULL
                           THEN coalesce(PAQUETE_CANTIDAD * PAQUETE_PRECIO, 0) END), 0) AS ingreso_paquetes,
         max(RECORRIDO_KM) AS km, max(CHOFER_FECHA_NAC) AS nacimiento, max(CHOFER_COSTO_HORA) AS costo_hora,
         max(MODELO_CAMION) AS modelo, max(MARCA_CAMION_MARCA) AS marca
  FROM fleet_extract WHERE VIAJE_FECHA_INICIO IS NOT NULL
  GROUP BY VIAJE_FECHA_INICIO, VIAJE_FECHA_FIN, VIAJE_CONSUMO_COMBUSTIBLE, RECORRIDO_PRECIO, CHOFER_NRO_LEGAJO,
           RECORRIDO_CIUDAD_ORIGEN, RECORRIDO_CIUDAD_DESTINO, CAMION_PATENTE),
trips AS MATERIALIZED (
  SELECT *,
         date_diff('hour', date_trunc('hour', VIAJE_FECHA_INICIO), date_trunc('hour', VIAJE_FECHA_FIN)) AS horas,
         RECORRIDO_PRECIO + ingreso_paquetes AS facturacion,
         CAST(year(VIAJE_FECHA_FIN) AS INTEGER) AS anio,
         CAST(((month(VIAJE_FECHA_FIN) - 1) // 4) + 1 AS VARCHAR) || 'Q' AS cuatrimestre,
         CASE WHEN year(VIAJE_FECHA_FIN) - year(nacimiento) BETWEEN 18 AND 30 THEN '18-30'
              WHEN year(VIAJE_FECHA_FIN) - year(nacimiento) BETWEEN 31 AND 50 THEN '31-50'
              WHEN year(VIAJE_FECHA_FIN) - year(nacimiento) >= 51 THEN '51+'
              ELSE 'unknown' END AS rango_edad,
         date_diff('hour', date_trunc('hour', VIAJE_FECHA_INICIO), date_trunc('hour', VIAJE_FECHA_FIN)) * costo_hora
           AS costo_chofer,
         VIAJE_CONSUMO_COMBUSTIBLE * 100 AS costo_combustible
  FROM trip_rows),
exec_rows AS MATERIALIZED (
  SELECT ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO, MECANICO_NRO_LEGAJO,
         TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO, TAREA_FECHA_FIN,
         max(TAREA_TIEMPO_ESTIMADO) AS estimado, max(MECANICO_COSTO_HORA) AS costo_hora,
         max(MODELO_CAMION) AS modelo, max(MARCA_CAMION_MARCA) AS marca
  FROM fleet_extract WHERE ORDEN_TRABAJO_FECHA IS NOT NULL
  GROUP BY ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO, MECANICO_NRO_LEGAJO,
           TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO, TAREA_FECHA_FIN),
usage_q AS MATERIALIZED (
  SELECT task_code, material_code, max(quantity) AS q FROM task_material_usage GROUP BY task_code, material_code),
exec_materials AS MATERIALIZED (
  SELECT x.*, CAST(coalesce(u.q, 1) AS BIGINT) AS unidades
  FROM (SELECT DISTINCT ORDEN_TRABAJO_FECHA, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO,
               MECANICO_NRO_LEGAJO, TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO, TAREA_FECHA_FIN,
               MATERIAL_COD, MATERIAL_PRECIO
        FROM fleet_extract WHERE ORDEN_TRABAJO_FECHA IS NOT NULL AND MATERIAL_COD IS NOT NULL) x
  LEFT JOIN usage_q u ON u.task_code = x.TAREA_CODIGO AND u.material_code = x.MATERIAL_COD),
execs AS MATERIALIZED (
  SELECT e.*,
         date_diff('day', CAST(e.TAREA_FECHA_INICIO AS DATE), CAST(e.TAREA_FECHA_FIN AS DATE)) AS dias,
         date_diff('day', CAST(e.TAREA_FECHA_INICIO AS DATE), CAST(e.TAREA_FECHA_FIN AS DATE)) * 8 * e.costo_hora
           AS costo_mano_obra,
         coalesce((SELECT sum(x.unidades * x.MATERIAL_PRECIO) FROM exec_materials x
                   WHERE x.ORDEN_TRABAJO_FECHA IS NOT DISTINCT FROM e.ORDEN_TRABAJO_FECHA
                     AND x.CAMION_PATENTE IS NOT DISTINCT FROM e.CAMION_PATENTE
                     AND x.TALLER_MAIL IS NOT DISTINCT FROM e.TALLER_MAIL
                     AND x.ORDEN_TRABAJO_ESTADO IS NOT DISTINCT FROM e.ORDEN_TRABAJO_ESTADO
                     AND x.TAREA_CODIGO IS NOT DISTINCT FROM e.TAREA_CODIGO
                     AND x.MECANICO_NRO_LEGAJO IS NOT DISTINCT FROM e.MECANICO_NRO_LEGAJO
                     AND x.TAREA_FECHA_INICIO_PLANIFICADO IS NOT DISTINCT FROM e.TAREA_FECHA_INICIO_PLANIFICADO
                     AND x.TAREA_FECHA_INICIO IS NOT DISTINCT FROM e.TAREA_FECHA_INICIO
                     AND x.TAREA_FECHA_FIN IS NOT DISTINCT FROM e.TAREA_FECHA_FIN), 0) AS costo_materiales
  FROM exec_rows e)
