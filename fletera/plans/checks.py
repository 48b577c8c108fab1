"""Constraint checks over a normalized model built without validation.

The legacy warehouse enforces NOT NULL, primary and foreign keys at insert time and
aborts on the first violation.  These jobs instead build the model as it
would be loaded (``strict=False`` keeps repeated employee numbers and task
codes) and report every violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fletera.operators.quality import check_foreign_key, check_not_null, check_primary_key
from fletera.plans.normalize import EMPLOYEE_ATTRS, NormalizedModel

# Mandatory attribute columns of each table (references may be null).
MANDATORY = {
    "route": ["ciudad_origen", "ciudad_destino", "precio", "kms"],
    "package_type": ["descripcion", "peso_max", "alto_max", "ancho_max", "largo_max", "precio"],
    "brand": ["descripcion"],
    "truck_model": ["descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max"],
    "truck": ["nro_chasis", "nro_motor", "fecha_alta", "patente"],
    "employee_type": ["tipo_descripcion"],
    "employee": [a for a, _ in EMPLOYEE_ATTRS],
    "trip": ["fecha_inicio", "fecha_fin", "combustible_consumido", "precio_recorrido_his"],
    "trip_package": ["paquete_cantidad", "paquete_precio_hist"],
    "workshop": ["nombre", "direccion", "ciudad", "mail", "telefono"],
    "material": ["codigo", "descripcion", "precio"],
    "task_type": ["descripcion"],
    "task": ["descripcion", "tiempo_estimado"],
    "task_material": [],
    "order_status": ["descripcion"],
    "work_order": ["fecha"],
    "order_task": ["fecha_planificada", "fecha_ini_real", "fecha_fin_real"],
}

# (child table, column, parent table, parent key) for every reference.
REFERENCES = [
    ("truck_model", "marca_id", "brand", "id"),
    ("truck", "modelo_id", "truck_model", "id"),
    ("employee", "tipo_id", "employee_type", "id"),
    ("trip", "chofer_legajo", "employee", "legajo"),
    ("trip", "recorrido_id", "route", "id"),
    ("trip", "camion_id", "truck", "id"),
    ("trip_package", "viaje_id", "trip", "id"),
    ("trip_package", "tipo_id", "package_type", "id"),
    ("task", "tipo_id", "task_type", "id"),
    ("task_material", "tarea_id", "task", "id"),
    ("task_material", "material_id", "material", "id"),
    ("work_order", "estado_id", "order_status", "id"),
    ("work_order", "camion_id", "truck", "id"),
    ("work_order", "taller_id", "workshop", "id"),
    ("order_task", "orden_id", "work_order", "id"),
    ("order_task", "tarea_id", "task", "id"),
    ("order_task", "mecanico_legajo", "employee", "legajo"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null_model(model: NormalizedModel) -> DataFrame:
    return _union([check_not_null(model.table(t), t, cols) for t, cols in MANDATORY.items() if cols])


def check_primary_keys(model: NormalizedModel) -> DataFrame:
    return check_primary_key(model.employee, "employee", "legajo").unionByName(
        check_primary_key(model.task, "task", "id")
    )


def check_foreign_keys(model: NormalizedModel) -> DataFrame:
    return _union(
        [check_foreign_key(model.table(c), c, col, model.table(p), key) for c, col, p, key in REFERENCES]
    )
