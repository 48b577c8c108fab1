WITH m AS (SELECT * FROM fleet_extract UNION ALL SELECT * FROM fleet_extract_late),
emp AS (
  SELECT DISTINCT CHOFER_NRO_LEGAJO AS legajo, 'CHOFER' AS tipo, CHOFER_NOMBRE AS a, CHOFER_APELLIDO AS b,
         CHOFER_DNI AS c, CHOFER_DIRECCION AS d, CHOFER_TELEFONO AS e, CHOFER_MAIL AS f, CHOFER_FECHA_NAC AS g,
         CHOFER_COSTO_HORA AS h
  FROM m WHERE CHOFER_NRO_LEGAJO IS NOT NULL
  UNION ALL
  SELECT DISTINCT MECANICO_NRO_LEGAJO, 'MECANICO', MECANICO_NOMBRE, MECANICO_APELLIDO, MECANICO_DNI,
         MECANICO_DIRECCION, MECANICO_TELEFONO, MECANICO_MAIL, MECANICO_FECHA_NAC, MECANICO_COSTO_HORA
  FROM m WHERE MECANICO_NRO_LEGAJO IS NOT NULL),
task AS (
  SELECT DISTINCT m.TAREA_CODIGO AS id, m.TAREA_DESCRIPCION, m.TIPO_TAREA, m.TAREA_TIEMPO_ESTIMADO
  FROM m WHERE m.TAREA_CODIGO IS NOT NULL AND m.TIPO_TAREA IS NOT NULL)
SELECT 'employee' AS table_name, legajo AS key_value, count(*) AS copies FROM emp GROUP BY legajo HAVING count(*) > 1
UNION ALL
SELECT 'task', id, count(*) FROM task GROUP BY id HAVING count(*) > 1
