-- prelude: activity
SELECT TALLER_MAIL AS taller_mail, CAST(year(ORDEN_TRABAJO_FECHA) AS INTEGER) AS anio, MATERIAL_COD AS material_codigo,
       CAST(sum(unidades) AS BIGINT) AS unidades, CAST(sum(unidades * MATERIAL_PRECIO) AS DECIMAL(18, 2)) AS gasto
FROM exec_materials GROUP BY 1, 2, 3
