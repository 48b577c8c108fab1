"""Trips and task executions identified straight from the extract.

The extract carries no trip or execution id.  A *trip* is a distinct
(start, end, fuel, route price, driver number, origin, destination, plate)
among trip rows; an *execution* is a distinct (order time, plate, workshop
mail, status, task code, mechanic number, planned start, start, end) among
maintenance rows.  These two tables are the base of the corrected facts and
of the operational analytics: each is one aggregation of the extract keyed by
the tuple, with partial aggregation on the map side, so repeated package or
material lines never travel through the shuffle.

Attributes that are not part of the tuple (driver birth and rate, km, model,
estimate, mechanic rate) are taken as the largest value seen on the tuple's
rows, which is deterministic when a source sends inconsistent copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fletera.functions.calendar import days_between, hours_between, term_first_day, term_label, term_last_day, years_between

TRIP_KEY = [
    "VIAJE_FECHA_INICIO",
    "VIAJE_FECHA_FIN",
    "VIAJE_CONSUMO_COMBUSTIBLE",
    "RECORRIDO_PRECIO",
    "CHOFER_NRO_LEGAJO",
    "RECORRIDO_CIUDAD_ORIGEN",
    "RECORRIDO_CIUDAD_DESTINO",
    "CAMION_PATENTE",
]

EXECUTION_KEY = [
    "ORDEN_TRABAJO_FECHA",
    "CAMION_PATENTE",
    "TALLER_MAIL",
    "ORDEN_TRABAJO_ESTADO",
    "TAREA_CODIGO",
    "MECANICO_NRO_LEGAJO",
    "TAREA_FECHA_INICIO_PLANIFICADO",
    "TAREA_FECHA_INICIO",
    "TAREA_FECHA_FIN",
]

# A work order, as the extract identifies it.
ORDER_KEY = ["ORDEN_TRABAJO_FECHA", "CAMION_PATENTE", "TALLER_MAIL", "ORDEN_TRABAJO_ESTADO"]

# Price of one litre of fuel and hours in a working day.
FUEL_PRICE = 100
WORKDAY_HOURS = 8

MONEY = "decimal(18,2)"


def age_band(age: Column) -> Column:
    """'18-30', '31-50', '51+' or 'unknown' (under 18 or no birth date)."""
    return (
        F.when(age.between(18, 30), F.lit("18-30"))
        .when(age.between(31, 50), F.lit("31-50"))
        .when(age >= 51, F.lit("51+"))
        .otherwise(F.lit("unknown"))
    )


def package_income() -> Column:
    """Income of one extract line: quantity x unit price for a package line, else nothing."""
    return F.when(
        F.col("PAQUETE_DESCRIPCION").isNotNull(),
        F.coalesce(F.col("PAQUETE_CANTIDAD").cast("decimal(18,0)") * F.col("PAQUETE_PRECIO"), F.lit(0)),
    )


def _model_and_brand(df: DataFrame) -> DataFrame:
    pair = {"modelo": F.col("_modelo.MODELO_CAMION"), "marca": F.col("_modelo.MARCA_CAMION_MARCA")}
    return df.withColumns(pair).drop("_modelo")


def trips(m: DataFrame) -> DataFrame:
    """One row per trip with its package income, driver and truck attributes, duration and cost."""
    t = (
        m.where(F.col("VIAJE_FECHA_INICIO").isNotNull())
        .groupBy(*TRIP_KEY)
        .agg(
            F.coalesce(F.sum(package_income()), F.lit(0).cast("decimal(18,2)")).alias("ingreso_paquetes"),
            F.count(F.col("PAQUETE_DESCRIPCION")).alias("lineas_paquete"),
            F.max("RECORRIDO_KM").alias("km"),
            F.max("CHOFER_FECHA_NAC").alias("nacimiento"),
            F.max("CHOFER_COSTO_HORA").alias("costo_hora"),
            # One pair, so that model and brand belong together.
            F.max(F.struct("MODELO_CAMION", "MARCA_CAMION_MARCA")).alias("_modelo"),
        )
    )
    return _model_and_brand(t).withColumns(
        {
            "horas": hours_between("VIAJE_FECHA_INICIO", "VIAJE_FECHA_FIN"),
            "facturacion": (F.col("RECORRIDO_PRECIO") + F.col("ingreso_paquetes")),
            "anio": F.year("VIAJE_FECHA_FIN"),
            "cuatrimestre": term_label("VIAJE_FECHA_FIN"),
            "rango_edad": age_band(years_between(F.col("nacimiento"), F.col("VIAJE_FECHA_FIN"))),
        }
    ).withColumns(
        {
            "costo_chofer": F.col("horas") * F.col("costo_hora"),
            "costo_combustible": F.col("VIAJE_CONSUMO_COMBUSTIBLE").cast("decimal(18,0)") * F.lit(FUEL_PRICE),
        }
    )


def usage_quantities(usage: DataFrame) -> DataFrame:
    """Largest known quantity per (task code, material code); a few hundred rows."""
    return usage.groupBy("task_code", "material_code").agg(F.max("quantity").alias("_qty"))


def execution_materials(m: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per (execution, material code, material price) with the units it consumes.

    Units default to 1 where the usage table knows no quantity.
    """
    lines = (
        m.where(F.col("ORDEN_TRABAJO_FECHA").isNotNull() & F.col("MATERIAL_COD").isNotNull())
        .select(*EXECUTION_KEY, "MATERIAL_COD", "MATERIAL_PRECIO")
        .distinct()
    )
    return with_units(lines, usage)


def with_units(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """Add the units that an execution's material line consumes."""
    q = usage_quantities(usage).select(
        F.col("task_code").alias("TAREA_CODIGO"), F.col("material_code").alias("MATERIAL_COD"), "_qty"
    )
    return lines.join(q, ["TAREA_CODIGO", "MATERIAL_COD"], "left").withColumn(
        "unidades", F.coalesce(F.col("_qty"), F.lit(1)).cast("long")
    ).drop("_qty")


def executions(m: DataFrame, usage: DataFrame | None = None) -> DataFrame:
    """One row per execution with its days, estimate, labour and (with ``usage``) material cost."""
    lines = m.where(F.col("ORDEN_TRABAJO_FECHA").isNotNull())
    found = {
        "estimado": F.col("TAREA_TIEMPO_ESTIMADO"),
        "costo_hora": F.col("MECANICO_COSTO_HORA"),
        # One pair, so that model and brand belong together.
        "_modelo": F.struct("MODELO_CAMION", "MARCA_CAMION_MARCA"),
        "taller_nombre": F.col("TALLER_NOMBRE"),
    }
    costs = []
    if usage is not None:
        # Each material at each price once, however often it is repeated.
        materials = lines.groupBy(*EXECUTION_KEY, "MATERIAL_COD", "MATERIAL_PRECIO")
        lines = with_units(materials.agg(*[F.max(c).alias(n) for n, c in found.items()]), usage)
        found = {n: F.col(n) for n in found}
        cost = F.when(F.col("MATERIAL_COD").isNotNull(), F.col("unidades").cast("decimal(18,0)") * F.col("MATERIAL_PRECIO"))
        costs = [F.coalesce(F.sum(cost), F.lit(0).cast("decimal(18,2)")).alias("costo_materiales")]
    ex = (
        lines.groupBy(*EXECUTION_KEY)
        .agg(*[F.max(c).alias(n) for n, c in found.items()], *costs)
        .withColumn("dias", days_between("TAREA_FECHA_INICIO", "TAREA_FECHA_FIN"))
        .withColumn("costo_mano_obra", F.col("dias") * F.lit(WORKDAY_HOURS) * F.col("costo_hora"))
    )
    return _model_and_brand(ex)


def term_calendar(terms: DataFrame) -> DataFrame:
    """First and last day for each distinct (anio, cuatrimestre)."""
    return terms.distinct().withColumns(
        {"first_day": term_first_day("anio", "cuatrimestre"), "last_day": term_last_day("anio", "cuatrimestre")}
    )
