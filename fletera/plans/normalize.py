"""Normalization: the wide extract becomes 17 relational tables.

Each builder reproduces how the legacy warehouse loads its table: which rows
qualify, which natural columns are deduplicated, and which lookups are matched
on which (sometimes partial) natural key.  Partial matches are kept on purpose:
a city pair seen with two prices yields two routes, and every trip on that
pair is linked to both, exactly as the legacy warehouse does.

Stored tables hold foreign keys, not copies of the referenced columns; the
``present_*`` functions join the display columns back for reporting.

Scale notes: every ``distinct`` runs as a partial + final aggregation, so the
repeats of the wide extract collapse on the map side before any shuffle.  Each
builder projects and deduplicates the extract *before* joining it to a lookup,
so joins see one row per entity, not one per extract line.  Lookups that stay
small (routes, models, statuses, task types, materials) are broadcast by Spark
from their measured size; trucks and employees grow with the data and are
joined by shuffle, with adaptive execution splitting the partition of a hot
plate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.functions.text import strip_numeric_suffix
from fletera.operators.relational import assign_keys, extract_entity, union_literals, unique_or_fail

DRIVER = "CHOFER"
MECHANIC = "MECANICO"

# The employee attributes, as (output column, extract column suffix).
EMPLOYEE_ATTRS = [
    ("nombre", "NOMBRE"),
    ("apellido", "APELLIDO"),
    ("dni", "DNI"),
    ("direccion", "DIRECCION"),
    ("telefono", "TELEFONO"),
    ("mail", "MAIL"),
    ("fecha_nacimiento", "FECHA_NAC"),
    ("costo_hora", "COSTO_HORA"),
]

# Columns of the trip tuple: a trip has no id in the extract.
TRIP_TUPLE = [
    "VIAJE_FECHA_INICIO",
    "VIAJE_FECHA_FIN",
    "VIAJE_CONSUMO_COMBUSTIBLE",
    "RECORRIDO_PRECIO",
    "CHOFER_NRO_LEGAJO",
    "RECORRIDO_CIUDAD_ORIGEN",
    "RECORRIDO_CIUDAD_DESTINO",
    "CAMION_PATENTE",
]

# Those that a trip row keeps as they are.
TRIP_COLUMN_NAMES = {
    "VIAJE_FECHA_INICIO": "fecha_inicio",
    "VIAJE_FECHA_FIN": "fecha_fin",
    "VIAJE_CONSUMO_COMBUSTIBLE": "combustible_consumido",
    "RECORRIDO_PRECIO": "precio_recorrido_his",
    "CHOFER_NRO_LEGAJO": "chofer_legajo",
}

# The whole key of a trip row, with its cities and plate as ids.
TRIP_KEYS = [*TRIP_COLUMN_NAMES.values(), "recorrido_id", "camion_id"]

# Load steps in the order the audit lists them.
LOAD_STEPS = [
    "route",
    "package_type",
    "brand",
    "truck_model",
    "truck",
    "employee_type",
    "employee_driver",
    "employee_mechanic",
    "trip",
    "trip_package",
    "workshop",
    "material",
    "task_type",
    "task",
    "task_material",
    "order_status",
    "work_order",
    "order_task",
]

# The 17 stored tables.
TABLES = [
    "route",
    "package_type",
    "brand",
    "truck_model",
    "truck",
    "employee_type",
    "employee",
    "trip",
    "trip_package",
    "workshop",
    "material",
    "task_type",
    "task",
    "task_material",
    "order_status",
    "work_order",
    "order_task",
]


def routes(m: DataFrame) -> DataFrame:
    """Distinct (origin, destination, price, km) where both cities are present."""
    return assign_keys(
        extract_entity(
            m,
            {
                "ciudad_origen": "RECORRIDO_CIUDAD_ORIGEN",
                "ciudad_destino": "RECORRIDO_CIUDAD_DESTINO",
                "precio": "RECORRIDO_PRECIO",
                "kms": "RECORRIDO_KM",
            },
            ["RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"],
        )
    )


def brands(m: DataFrame) -> DataFrame:
    return assign_keys(extract_entity(m, {"descripcion": "MARCA_CAMION_MARCA"}, ["MARCA_CAMION_MARCA"]))


def package_types(m: DataFrame) -> DataFrame:
    return assign_keys(
        extract_entity(
            m,
            {
                "descripcion": "PAQUETE_DESCRIPCION",
                "peso_max": "PAQUETE_PESO_MAX",
                "alto_max": "PAQUETE_ALTO_MAX",
                "ancho_max": "PAQUETE_ANCHO_MAX",
                "largo_max": "PAQUETE_LARGO_MAX",
                "precio": "PAQUETE_PRECIO",
            },
            ["PAQUETE_DESCRIPCION"],
        )
    )


def order_statuses(m: DataFrame) -> DataFrame:
    return assign_keys(extract_entity(m, {"descripcion": "ORDEN_TRABAJO_ESTADO"}, ["ORDEN_TRABAJO_ESTADO"]))


def materials(m: DataFrame) -> DataFrame:
    """Code, cleaned description and price; the description is cleaned before deduplication."""
    return assign_keys(
        extract_entity(
            m,
            {
                "codigo": "MATERIAL_COD",
                "descripcion": strip_numeric_suffix("MATERIAL_DESCRIPCION"),
                "precio": "MATERIAL_PRECIO",
            },
            ["MATERIAL_COD"],
        )
    )


def task_types(m: DataFrame) -> DataFrame:
    return assign_keys(extract_entity(m, {"descripcion": "TIPO_TAREA"}, ["TIPO_TAREA"]))


def employee_types(m: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("tipo_descripcion", T.StringType())])
    return union_literals(m.sparkSession, [(1, DRIVER), (2, MECHANIC)], schema)


def truck_models(m: DataFrame, brand: DataFrame) -> DataFrame:
    """Distinct model specs per brand; rows whose brand is not a loaded brand drop out."""
    specs = extract_entity(
        m,
        {
            "descripcion": "MODELO_CAMION",
            "capacidad_tanque": "MODELO_CAPACIDAD_TANQUE",
            "capacidad_carga": "MODELO_CAPACIDAD_CARGA",
            "velocidad_max": "MODELO_VELOCIDAD_MAX",
            "marca": "MARCA_CAMION_MARCA",
        },
    )
    b = brand.select(F.col("id").alias("marca_id"), F.col("descripcion").alias("marca"))
    joined = specs.join(b, "marca", "inner")
    return assign_keys(
        joined.select(
            "descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max", "marca_id", "marca"
        ),
        order_by=["descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max", "marca"],
    )


def trucks(m: DataFrame, truck_model: DataFrame) -> DataFrame:
    """Distinct trucks linked to every model row with the same spec, brand not compared."""
    spec = ["descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max"]
    src = extract_entity(
        m,
        {
            "nro_chasis": "CAMION_NRO_CHASIS",
            "nro_motor": "CAMION_NRO_MOTOR",
            "fecha_alta": "CAMION_FECHA_ALTA",
            "patente": "CAMION_PATENTE",
            "descripcion": "MODELO_CAMION",
            "capacidad_tanque": "MODELO_CAPACIDAD_TANQUE",
            "capacidad_carga": "MODELO_CAPACIDAD_CARGA",
            "velocidad_max": "MODELO_VELOCIDAD_MAX",
        },
    )
    tm = truck_model.select(F.col("id").alias("modelo_id"), *spec)
    joined = src.join(tm, spec, "inner")
    return assign_keys(joined.select("nro_chasis", "nro_motor", "fecha_alta", "patente", "modelo_id"))


def workshops(m: DataFrame) -> DataFrame:
    return assign_keys(
        extract_entity(
            m,
            {
                "nombre": "TALLER_NOMBRE",
                "direccion": "TALLER_DIRECCION",
                "ciudad": "TALLER_CIUDAD",
                "mail": "TALLER_MAIL",
                "telefono": "TALLER_TELEFONO",
            },
            ["TALLER_MAIL"],
        )
    )


def _employee_role(m: DataFrame, prefix: str, role: str, role_id: int) -> DataFrame:
    cols = {"legajo": f"{prefix}_NRO_LEGAJO"}
    cols.update({out: f"{prefix}_{suffix}" for out, suffix in EMPLOYEE_ATTRS})
    return extract_entity(m, cols, [f"{prefix}_NRO_LEGAJO"]).withColumns(
        {"tipo": F.lit(role), "tipo_id": F.lit(role_id).cast("long")}
    )


def drivers(m: DataFrame) -> DataFrame:
    return _employee_role(m, "CHOFER", DRIVER, 1)


def mechanics(m: DataFrame) -> DataFrame:
    return _employee_role(m, "MECANICO", MECHANIC, 2)


def employees(m: DataFrame, strict: bool = True) -> DataFrame:
    """Drivers and mechanics in one table keyed by the source number.

    A number carried with two attribute sets, or in both roles, fails the job
    naming the employee table; with ``strict=False`` such rows are all kept,
    for the data-quality checks to find.
    """
    both = drivers(m).unionByName(mechanics(m))
    if not strict:
        return both
    return unique_or_fail(both, "legajo", "employee", "employee number")


def tasks(m: DataFrame, task_type: DataFrame, strict: bool = True) -> DataFrame:
    """Tasks keyed by their source code; a code with two attribute sets fails the job."""
    src = extract_entity(
        m,
        {
            "id": "TAREA_CODIGO",
            "descripcion": "TAREA_DESCRIPCION",
            "tipo": "TIPO_TAREA",
            "tiempo_estimado": "TAREA_TIEMPO_ESTIMADO",
        },
        ["TAREA_CODIGO"],
    )
    tt = task_type.select(F.col("id").alias("tipo_id"), F.col("descripcion").alias("tipo"))
    joined = src.join(tt, "tipo", "inner").select("id", "descripcion", "tipo", "tiempo_estimado", "tipo_id")
    if not strict:
        return joined
    return unique_or_fail(joined, "id", "task", "task code")


def task_materials(m: DataFrame, material: DataFrame) -> DataFrame:
    """Which material rows each task code uses; the extract carries no quantity."""
    pairs = extract_entity(m, {"tarea_id": "TAREA_CODIGO", "codigo": "MATERIAL_COD"}, ["TAREA_CODIGO", "MATERIAL_COD"])
    mat = material.select(F.col("id").alias("material_id"), "codigo")
    joined = pairs.join(mat, "codigo", "inner").select(
        "tarea_id", "material_id", F.lit(None).cast("int").alias("material_cantidad")
    )
    return assign_keys(joined, order_by=["tarea_id", "material_id"])


def _with_trip_keys(m: DataFrame, route: DataFrame, truck: DataFrame) -> DataFrame:
    """Rows with a start time, for every route of their city pair and every truck row of their plate."""
    r = route.select(
        F.col("id").alias("recorrido_id"),
        F.col("ciudad_origen").alias("RECORRIDO_CIUDAD_ORIGEN"),
        F.col("ciudad_destino").alias("RECORRIDO_CIUDAD_DESTINO"),
    )
    t = truck.select(F.col("id").alias("camion_id"), F.col("patente").alias("CAMION_PATENTE"))
    return (
        m.where(F.col("VIAJE_FECHA_INICIO").isNotNull())
        .join(r, ["RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"], "inner")
        .join(t, "CAMION_PATENTE", "inner")
        .withColumnsRenamed(TRIP_COLUMN_NAMES)
    )


def trips(m: DataFrame, route: DataFrame, truck: DataFrame) -> DataFrame:
    """Trips linked to every route of their city pair and every truck row of their plate.

    Cities and plates become ids before repeats are removed, so no text is shuffled.
    """
    return assign_keys(extract_entity(_with_trip_keys(m, route, truck), {c: c for c in TRIP_KEYS}))


def trip_starts(m: DataFrame, truck: DataFrame) -> DataFrame:
    """A start time for each plate and month in which a loaded trip starts, without building the trips.

    A trip is loaded where both cities are given, as then its route is, and
    its plate is that of a loaded truck.
    """
    located = m.dropna(subset=["VIAJE_FECHA_INICIO", "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"])
    month = F.year("VIAJE_FECHA_INICIO") * 12 + F.month("VIAJE_FECHA_INICIO")
    starts = located.groupBy(F.col("CAMION_PATENTE").alias("patente"), month.alias("month")).agg(
        F.min("VIAJE_FECHA_INICIO").alias("fecha_inicio")
    )
    return starts.join(truck.select("patente"), "patente", "left_semi").select("fecha_inicio")


def trip_packages(
    m: DataFrame, package_type: DataFrame, trip: DataFrame, route: DataFrame, truck: DataFrame
) -> DataFrame:
    """Quantity per (trip row, package type row, unit price), repeats counted again.

    Lines find their trip by numbers and times alone, as their cities, plates
    and descriptions become ids first.  A trip row has a key of its own, so
    lines summed per key, type and price are summed per trip row.
    """
    pt = package_type.select(F.col("id").alias("tipo_id"), F.col("descripcion").alias("PAQUETE_DESCRIPCION"))
    lines = (
        _with_trip_keys(m, route, truck)
        .join(pt, "PAQUETE_DESCRIPCION", "inner")
        .groupBy(*TRIP_KEYS, "tipo_id", F.col("PAQUETE_PRECIO").alias("paquete_precio_hist"))
        .agg(F.sum("PAQUETE_CANTIDAD").alias("paquete_cantidad"))
    )
    summed = lines.join(trip.select(F.col("id").alias("viaje_id"), *TRIP_KEYS), TRIP_KEYS, "inner").select(
        "viaje_id", "tipo_id", "paquete_precio_hist", "paquete_cantidad"
    )
    return assign_keys(summed, order_by=["viaje_id", "tipo_id", "paquete_precio_hist"])


def work_orders(m: DataFrame, order_status: DataFrame, workshop: DataFrame, truck: DataFrame) -> DataFrame:
    """Orders matched on status label, workshop (mail, address) and plate."""
    src = extract_entity(
        m,
        {
            "fecha": "ORDEN_TRABAJO_FECHA",
            "estado": "ORDEN_TRABAJO_ESTADO",
            "mail": "TALLER_MAIL",
            "direccion": "TALLER_DIRECCION",
            "patente": "CAMION_PATENTE",
        },
        ["ORDEN_TRABAJO_FECHA"],
    )
    st = order_status.select(F.col("id").alias("estado_id"), F.col("descripcion").alias("estado"))
    ws = workshop.select(F.col("id").alias("taller_id"), "mail", "direccion")
    tr = truck.select(F.col("id").alias("camion_id"), "patente")
    joined = src.join(st, "estado").join(ws, ["mail", "direccion"]).join(tr, "patente")
    return assign_keys(joined.select("fecha", "estado_id", "camion_id", "taller_id"))


def order_tasks(
    m: DataFrame, work_order: DataFrame, truck: DataFrame, task: DataFrame, employee: DataFrame
) -> DataFrame:
    """Task executions matched as the legacy warehouse matches them.

    The order is found by (order time, plate) only, the task by description
    and the mechanic by number, so same-time orders of a truck share their
    executions and namesake tasks both match.
    """
    src = extract_entity(
        m,
        {
            "fecha": "ORDEN_TRABAJO_FECHA",
            "patente": "CAMION_PATENTE",
            "descripcion": "TAREA_DESCRIPCION",
            "mecanico_legajo": "MECANICO_NRO_LEGAJO",
            "fecha_planificada": "TAREA_FECHA_INICIO_PLANIFICADO",
            "fecha_ini_real": "TAREA_FECHA_INICIO",
            "fecha_fin_real": "TAREA_FECHA_FIN",
        },
        ["ORDEN_TRABAJO_FECHA"],
    )
    orders = work_order.join(truck.select(F.col("id").alias("camion_id"), "patente"), "camion_id").select(
        F.col("id").alias("orden_id"), "fecha", "patente"
    )
    # Numbers and codes that occur twice, as they may before validation, match once.
    tk = task.select(F.col("id").alias("tarea_id"), "descripcion").distinct()
    emp = employee.select(F.col("legajo").alias("mecanico_legajo")).distinct()
    joined = src.join(orders, ["fecha", "patente"]).join(tk, "descripcion").join(emp, "mecanico_legajo")
    return assign_keys(
        joined.select(
            "fecha_planificada", "fecha_ini_real", "fecha_fin_real", "orden_id", "tarea_id", "mecanico_legajo"
        )
    )


Materializer = Callable[[DataFrame, str], DataFrame]


def _lazy(df: DataFrame, name: str) -> DataFrame:
    return df


class NormalizedModel:
    """The 17 normalized tables of one extract, built on first use.

    ``materialize(df, name)`` decides how a built table is kept: lazily (the
    default, each consumer embeds its plan), checkpointed, or written and read
    back.  Later tiers are always built from the kept version, so a written
    model is read back instead of recomputed from the extract.
    """

    def __init__(self, extract: DataFrame, materialize: Materializer | None = None, strict: bool = True):
        self.extract = extract
        self._keep = materialize or _lazy
        self.strict = strict

    @classmethod
    def from_tables(cls, extract: DataFrame, tables: dict[str, DataFrame]) -> "NormalizedModel":
        """A model whose tables were built earlier (for example read back from a warehouse)."""
        model = cls(extract)
        for name, df in tables.items():
            model.__dict__[name] = df
        return model

    def _k(self, df: DataFrame, name: str) -> DataFrame:
        return self._keep(df, name)

    @cached_property
    def route(self) -> DataFrame:
        return self._k(routes(self.extract), "route")

    @cached_property
    def brand(self) -> DataFrame:
        return self._k(brands(self.extract), "brand")

    @cached_property
    def package_type(self) -> DataFrame:
        return self._k(package_types(self.extract), "package_type")

    @cached_property
    def order_status(self) -> DataFrame:
        return self._k(order_statuses(self.extract), "order_status")

    @cached_property
    def material(self) -> DataFrame:
        return self._k(materials(self.extract), "material")

    @cached_property
    def task_type(self) -> DataFrame:
        return self._k(task_types(self.extract), "task_type")

    @cached_property
    def employee_type(self) -> DataFrame:
        return self._k(employee_types(self.extract), "employee_type")

    @cached_property
    def workshop(self) -> DataFrame:
        return self._k(workshops(self.extract), "workshop")

    @cached_property
    def employee(self) -> DataFrame:
        return self._k(employees(self.extract, self.strict), "employee")

    @cached_property
    def truck_model(self) -> DataFrame:
        return self._k(truck_models(self.extract, self.brand), "truck_model")

    @cached_property
    def truck(self) -> DataFrame:
        return self._k(trucks(self.extract, self.truck_model), "truck")

    @cached_property
    def task(self) -> DataFrame:
        return self._k(tasks(self.extract, self.task_type, self.strict), "task")

    @cached_property
    def task_material(self) -> DataFrame:
        return self._k(task_materials(self.extract, self.material), "task_material")

    @cached_property
    def trip(self) -> DataFrame:
        return self._k(trips(self.extract, self.route, self.truck), "trip")

    def trip_starts(self) -> DataFrame:
        """Start times that cover every month with a trip; from the trips, where they have been built."""
        if "trip" in self.__dict__:
            return self.trip.select("fecha_inicio")
        return trip_starts(self.extract, self.truck)

    @cached_property
    def trip_package(self) -> DataFrame:
        return self._k(
            trip_packages(self.extract, self.package_type, self.trip, self.route, self.truck), "trip_package"
        )

    @cached_property
    def work_order(self) -> DataFrame:
        return self._k(work_orders(self.extract, self.order_status, self.workshop, self.truck), "work_order")

    @cached_property
    def order_task(self) -> DataFrame:
        return self._k(order_tasks(self.extract, self.work_order, self.truck, self.task, self.employee), "order_task")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# ---------------------------------------------------------------- presentation


def present_truck_model(model: NormalizedModel) -> DataFrame:
    return model.truck_model.select(
        "id", "descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max", "marca"
    )


def present_truck(model: NormalizedModel) -> DataFrame:
    tm = model.truck_model.select(F.col("id").alias("modelo_id"), F.col("descripcion").alias("modelo"), "marca")
    return model.truck.join(tm, "modelo_id").select(
        "id", "nro_chasis", "nro_motor", "fecha_alta", "patente", "modelo", "marca"
    )


def present_employee(model: NormalizedModel) -> DataFrame:
    return model.employee.select("legajo", *[a for a, _ in EMPLOYEE_ATTRS], "tipo")


def present_task(model: NormalizedModel) -> DataFrame:
    return model.task.select("id", "descripcion", "tipo", "tiempo_estimado")


def present_task_material(model: NormalizedModel) -> DataFrame:
    mat = model.material.select(
        F.col("id").alias("material_id"),
        F.col("codigo").alias("material_codigo"),
        F.col("descripcion").alias("material_descripcion"),
        F.col("precio").alias("material_precio"),
    )
    return model.task_material.join(mat, "material_id").select(
        "id", "tarea_id", "material_codigo", "material_descripcion", "material_precio", "material_cantidad"
    )


def _trip_display(model: NormalizedModel) -> DataFrame:
    r = model.route.select(
        F.col("id").alias("recorrido_id"),
        "ciudad_origen",
        "ciudad_destino",
        F.col("precio").alias("recorrido_precio"),
        F.col("kms").alias("recorrido_kms"),
    )
    tm = model.truck_model.select(F.col("id").alias("modelo_id"), F.col("descripcion").alias("truck_modelo"),
                                  F.col("marca").alias("truck_marca"))
    t = model.truck.join(tm, "modelo_id").select(F.col("id").alias("camion_id"), "patente", "truck_modelo", "truck_marca")
    return model.trip.join(r, "recorrido_id").join(t, "camion_id")


TRIP_COLUMNS = [
    "fecha_inicio",
    "fecha_fin",
    "combustible_consumido",
    "precio_recorrido_his",
    "chofer_legajo",
    "ciudad_origen",
    "ciudad_destino",
    "recorrido_precio",
    "recorrido_kms",
    "patente",
    "truck_modelo",
    "truck_marca",
]


def present_trip(model: NormalizedModel) -> DataFrame:
    return _trip_display(model).select("id", *TRIP_COLUMNS)


def present_trip_package(model: NormalizedModel) -> DataFrame:
    trip = _trip_display(model).select(F.col("id").alias("viaje_id"), *[F.col(c).alias(f"trip_{c}") for c in TRIP_COLUMNS])
    pt_cols = ["descripcion", "peso_max", "alto_max", "ancho_max", "largo_max", "precio"]
    pt = model.package_type.select(F.col("id").alias("tipo_id"), *[F.col(c).alias(f"tipo_{c}") for c in pt_cols])
    return model.trip_package.join(trip, "viaje_id").join(pt, "tipo_id").select(
        "id",
        *[f"trip_{c}" for c in TRIP_COLUMNS],
        *[f"tipo_{c}" for c in pt_cols],
        "paquete_precio_hist",
        F.col("paquete_cantidad").cast("long").alias("paquete_cantidad"),
    )


WORK_ORDER_COLUMNS = [
    "fecha",
    "estado",
    "patente",
    "truck_modelo",
    "truck_marca",
    "taller_nombre",
    "taller_direccion",
    "taller_ciudad",
    "taller_mail",
    "taller_telefono",
]


def _work_order_display(model: NormalizedModel) -> DataFrame:
    st = model.order_status.select(F.col("id").alias("estado_id"), F.col("descripcion").alias("estado"))
    ws = model.workshop.select(
        F.col("id").alias("taller_id"),
        *[F.col(c).alias(f"taller_{c}") for c in ["nombre", "direccion", "ciudad", "mail", "telefono"]],
    )
    tm = model.truck_model.select(F.col("id").alias("modelo_id"), F.col("descripcion").alias("truck_modelo"),
                                  F.col("marca").alias("truck_marca"))
    t = model.truck.join(tm, "modelo_id").select(F.col("id").alias("camion_id"), "patente", "truck_modelo", "truck_marca")
    return model.work_order.join(st, "estado_id").join(ws, "taller_id").join(t, "camion_id")


def present_work_order(model: NormalizedModel) -> DataFrame:
    return _work_order_display(model).select("id", *WORK_ORDER_COLUMNS)


def present_order_task(model: NormalizedModel) -> DataFrame:
    orders = _work_order_display(model).select(
        F.col("id").alias("orden_id"), *[F.col(c).alias(f"orden_{c}") for c in WORK_ORDER_COLUMNS]
    )
    return model.order_task.join(orders, "orden_id").select(
        "id",
        "fecha_planificada",
        "fecha_ini_real",
        "fecha_fin_real",
        *[f"orden_{c}" for c in WORK_ORDER_COLUMNS],
        "tarea_id",
        "mecanico_legajo",
    )


PRESENTERS: dict[str, Callable[[NormalizedModel], DataFrame]] = {
    "route": lambda md: md.route.select("id", "ciudad_origen", "ciudad_destino", "precio", "kms"),
    "brand": lambda md: md.brand.select("id", "descripcion"),
    "package_type": lambda md: md.package_type.select(
        "id", "descripcion", "peso_max", "alto_max", "ancho_max", "largo_max", "precio"
    ),
    "order_status": lambda md: md.order_status.select("id", "descripcion"),
    "material": lambda md: md.material.select("id", "codigo", "descripcion", "precio"),
    "task_type": lambda md: md.task_type.select("id", "descripcion"),
    "truck_model": present_truck_model,
    "truck": present_truck,
    "workshop": lambda md: md.workshop.select("id", "nombre", "direccion", "ciudad", "mail", "telefono"),
    "employee": present_employee,
    "task": present_task,
    "task_material": present_task_material,
    "trip": present_trip,
    "trip_package": present_trip_package,
    "work_order": present_work_order,
    "order_task": present_order_task,
}
