WITH lines AS (
  SELECT DISTINCT ORDEN_TRABAJO_FECHA AS ordered, CAMION_PATENTE, TALLER_MAIL, ORDEN_TRABAJO_ESTADO, TAREA_CODIGO AS task,
    MECANICO_NRO_LEGAJO, TAREA_FECHA_INICIO_PLANIFICADO, TAREA_FECHA_INICIO, TAREA_FECHA_FIN,
    MATERIAL_COD AS mat, MATERIAL_PRECIO AS price
  FROM fleet_extract
  WHERE ORDEN_TRABAJO_FECHA IS NOT NULL AND MATERIAL_COD IS NOT NULL AND MATERIAL_PRECIO IS NOT NULL),
h AS (SELECT * FROM task_material_history WHERE quantity IS NOT NULL),
moments AS (SELECT DISTINCT ordered, task, mat FROM lines),
latest AS (
  SELECT m.ordered, m.task, m.mat, h.quantity FROM moments m JOIN h ON task_code = task AND material_code = mat AND valid_from <= ordered
  QUALIFY row_number() OVER (PARTITION BY m.ordered, m.task, m.mat ORDER BY valid_from DESC, quantity DESC) = 1),
earliest AS (
  SELECT task_code AS task, material_code AS mat, quantity FROM h
  QUALIFY row_number() OVER (PARTITION BY task_code, material_code ORDER BY valid_from, quantity DESC) = 1),
base AS (SELECT mat, price FROM lines QUALIFY row_number() OVER (PARTITION BY mat ORDER BY ordered, price) = 1),
priced AS (
  SELECT year(ordered) AS anio, lines.mat, lines.price AS p, base.price AS bp,
    coalesce(latest.quantity, earliest.quantity, 1) AS q, coalesce(earliest.quantity, 1) AS bq
  FROM lines JOIN base USING (mat) LEFT JOIN latest USING (ordered, task, mat) LEFT JOIN earliest USING (task, mat))
SELECT anio, mat AS material_codigo, sum(q * p)::DECIMAL(18,2) AS gasto, sum(bq * bp)::DECIMAL(18,2) AS gasto_base,
  sum((q - bq) * bp)::DECIMAL(18,2) AS efecto_uso, sum(q * (p - bp))::DECIMAL(18,2) AS efecto_precio
FROM priced GROUP BY ALL
