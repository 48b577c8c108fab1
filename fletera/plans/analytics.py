"""Operational analytics over trips, executions and raw extract lines.

All of these are aggregations of the trip and execution tables of
``activity`` (or of raw lines), grouped by small keys after a partial
aggregation, so the shuffle carries one partial row per key and map task.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from fletera.functions.calendar import days_between, term_label
from fletera.plans.activity import MONEY, TRIP_KEY, execution_materials, executions, trips
from fletera.session import ensure_checkpoint_dir
from fletera.sources.extract import EXTRACT_COLUMNS


def route_margin_by_term(m: DataFrame) -> DataFrame:
    """Trips, revenue, costs and margin per city pair and term of trip end."""
    t = trips(m).where(F.col("VIAJE_FECHA_FIN").isNotNull())
    g = t.groupBy(
        "anio",
        "cuatrimestre",
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"),
        F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino"),
    ).agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("facturacion").cast(MONEY).alias("facturacion"),
        F.sum("costo_chofer").cast(MONEY).alias("costo_chofer"),
        F.sum("costo_combustible").cast(MONEY).alias("costo_combustible"),
    )
    return g.withColumn(
        "margen", (F.col("facturacion") - F.col("costo_chofer") - F.col("costo_combustible")).cast(MONEY)
    )


def fuel_per_100km_by_model(m: DataFrame) -> DataFrame:
    """Litres per 100 km per truck model and brand over all trips with fuel and distance."""
    t = trips(m).where(F.col("VIAJE_CONSUMO_COMBUSTIBLE").isNotNull() & F.col("km").isNotNull())
    g = t.groupBy("modelo", "marca").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum(F.col("VIAJE_CONSUMO_COMBUSTIBLE").cast("long")).alias("litros"),
        F.sum(F.col("km").cast("long")).alias("km"),
    )
    return g.withColumn(
        "litros_100km",
        F.when(F.col("km") != 0, F.lit(100.0) * F.col("litros").cast("double") / F.col("km").cast("double")),
    )


def driver_activity(m: DataFrame) -> DataFrame:
    """Per driver: trips, hours, distance, cost and first and last start."""
    t = trips(m).where(F.col("VIAJE_FECHA_FIN").isNotNull() & F.col("CHOFER_NRO_LEGAJO").isNotNull())
    return t.groupBy(F.col("CHOFER_NRO_LEGAJO").alias("chofer_legajo")).agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum(F.col("horas").cast("long")).alias("horas"),
        F.sum(F.coalesce(F.col("km"), F.lit(0)).cast("long")).alias("km"),
        F.sum("costo_chofer").cast(MONEY).alias("costo"),
        F.min("VIAJE_FECHA_INICIO").alias("primer_viaje"),
        F.max("VIAJE_FECHA_INICIO").alias("ultimo_viaje"),
    )


def schedule_slip_by_workshop(m: DataFrame) -> DataFrame:
    """How many days after plan tasks start, per workshop mail and year of plan."""
    ex = executions(m).where(
        F.col("TAREA_FECHA_INICIO_PLANIFICADO").isNotNull() & F.col("TAREA_FECHA_INICIO").isNotNull()
    )
    ex = ex.withColumn("_slip", days_between("TAREA_FECHA_INICIO_PLANIFICADO", "TAREA_FECHA_INICIO"))
    return ex.groupBy(
        F.col("TALLER_MAIL").alias("taller_mail"), F.year("TAREA_FECHA_INICIO_PLANIFICADO").alias("anio")
    ).agg(
        F.count(F.lit(1)).alias("ejecuciones"),
        (F.sum(F.col("_slip").cast("double")) / F.count(F.lit(1))).alias("slip_medio"),
        F.count_if(F.col("_slip") > 0).alias("tarde"),
    )


def task_overrun_share(m: DataFrame) -> DataFrame:
    """Share of each task's executions that took more days than estimated."""
    ex = executions(m).where(
        F.col("TAREA_FECHA_INICIO").isNotNull() & F.col("TAREA_FECHA_FIN").isNotNull() & F.col("estimado").isNotNull()
    )
    g = ex.groupBy(F.col("TAREA_CODIGO").alias("tarea_id")).agg(
        F.count(F.lit(1)).alias("ejecuciones"),
        F.count_if(F.col("dias") > F.col("estimado")).alias("excedidas"),
    )
    return g.withColumn("share", F.col("excedidas").cast("double") / F.col("ejecuciones").cast("double"))


def truck_utilization_by_term(m: DataFrame) -> DataFrame:
    """Per plate and term: trips ending, hours on the road, distance and workshop days.

    Workshop days are distinct calendar days covered by the plate's executions
    ending in the term: in order of their first day, each adds the days after
    the last one covered so far.  A group has one row per first day at most.
    """
    t = (
        trips(m)
        .where(F.col("VIAJE_FECHA_FIN").isNotNull())
        .groupBy(F.col("CAMION_PATENTE").alias("patente"), "anio", "cuatrimestre")
        .agg(
            F.count(F.lit(1)).alias("viajes"),
            F.sum(F.col("horas").cast("long")).alias("horas"),
            F.sum(F.coalesce(F.col("km"), F.lit(0)).cast("long")).alias("km"),
        )
    )
    ex = executions(m).where(F.col("TAREA_FECHA_FIN").isNotNull())
    ex = ex.select(
        F.col("CAMION_PATENTE").alias("patente"),
        F.year("TAREA_FECHA_FIN").alias("anio"),
        term_label("TAREA_FECHA_FIN").alias("cuatrimestre"),
        F.to_date("TAREA_FECHA_INICIO").alias("_d0"),
        F.to_date("TAREA_FECHA_FIN").alias("_d1"),
    )
    terms_with_exec = ex.select("patente", "anio", "cuatrimestre").distinct()
    group = ["patente", "anio", "cuatrimestre"]
    spans = ex.where(F.col("_d0") <= F.col("_d1")).groupBy(*group, "_d0").agg(F.max("_d1").alias("_d1"))
    earlier = Window.partitionBy(*group).orderBy("_d0").rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.greatest("_d0", F.date_add("_covered", 1))
    days = (
        spans.withColumn("_covered", F.max("_d1").over(earlier))
        .groupBy(*group)
        .agg(F.sum(F.greatest(F.datediff("_d1", first_new) + 1, F.lit(0))).alias("dias_taller"))
    )
    workshop = terms_with_exec.join(days, ["patente", "anio", "cuatrimestre"], "left")
    both = t.join(workshop, ["patente", "anio", "cuatrimestre"], "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "patente",
        "anio",
        "cuatrimestre",
        F.coalesce("viajes", zero).alias("viajes"),
        F.coalesce("horas", zero).alias("horas"),
        F.coalesce("km", zero).alias("km"),
        F.coalesce("dias_taller", zero).alias("dias_taller"),
    )


def mechanic_workload(m: DataFrame) -> DataFrame:
    """Per mechanic and year of task end: executions, labour days and cost."""
    ex = executions(m).where(
        F.col("TAREA_FECHA_INICIO").isNotNull()
        & F.col("TAREA_FECHA_FIN").isNotNull()
        & F.col("MECANICO_NRO_LEGAJO").isNotNull()
    )
    return ex.groupBy(F.col("MECANICO_NRO_LEGAJO").alias("mecanico_legajo"), F.year("TAREA_FECHA_FIN").alias("anio")).agg(
        F.count(F.lit(1)).alias("ejecuciones"),
        F.sum(F.col("dias").cast("long")).alias("dias"),
        F.sum("costo_mano_obra").cast(MONEY).alias("costo"),
    )


def package_volume_by_route(m: DataFrame) -> DataFrame:
    """Units and income per city pair, package description and year of start (raw lines)."""
    lines = m.where(
        F.col("RECORRIDO_CIUDAD_ORIGEN").isNotNull()
        & F.col("RECORRIDO_CIUDAD_DESTINO").isNotNull()
        & F.col("VIAJE_FECHA_INICIO").isNotNull()
        & F.col("PAQUETE_DESCRIPCION").isNotNull()
    )
    return lines.groupBy(
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"),
        F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino"),
        F.col("PAQUETE_DESCRIPCION").alias("paquete"),
        F.year("VIAJE_FECHA_INICIO").alias("anio"),
    ).agg(
        F.sum(F.coalesce(F.col("PAQUETE_CANTIDAD"), F.lit(0)).cast("long")).alias("unidades"),
        F.sum(F.coalesce(F.col("PAQUETE_CANTIDAD").cast("decimal(18,0)") * F.col("PAQUETE_PRECIO"), F.lit(0)))
        .cast(MONEY)
        .alias("ingreso"),
    )


def material_spend_by_workshop(m: DataFrame, usage: DataFrame) -> DataFrame:
    """Units and spend per workshop mail, year of order and material code."""
    mats = execution_materials(m, usage)
    return mats.groupBy(
        F.col("TALLER_MAIL").alias("taller_mail"),
        F.year("ORDEN_TRABAJO_FECHA").alias("anio"),
        F.col("MATERIAL_COD").alias("material_codigo"),
    ).agg(
        F.sum("unidades").alias("unidades"),
        F.sum(F.col("unidades").cast("decimal(18,0)") * F.col("MATERIAL_PRECIO")).cast(MONEY).alias("gasto"),
    )


def route_price_history(m: DataFrame) -> DataFrame:
    """Every price of each city pair with the trips and period that used it, numbered oldest first."""
    priced = m.where(
        F.col("RECORRIDO_CIUDAD_ORIGEN").isNotNull()
        & F.col("RECORRIDO_CIUDAD_DESTINO").isNotNull()
        & F.col("RECORRIDO_PRECIO").isNotNull()
    )
    keys = [
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"),
        F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino"),
        F.col("RECORRIDO_PRECIO").alias("precio"),
    ]
    periods = priced.groupBy(*keys).agg(
        F.min("VIAJE_FECHA_INICIO").alias("first_start"), F.max("VIAJE_FECHA_INICIO").alias("last_start")
    )
    trip_counts = (
        priced.where(F.col("VIAJE_FECHA_INICIO").isNotNull())
        .select(*TRIP_KEY)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    hist = periods.join(trip_counts, ["ciudad_origen", "ciudad_destino", "precio"], "left").withColumn(
        "trips", F.coalesce(F.col("trips"), F.lit(0).cast("long"))
    )
    # One window partition per city pair over its handful of prices.
    w = Window.partitionBy("ciudad_origen", "ciudad_destino").orderBy(
        F.col("first_start").asc_nulls_last(), F.col("precio").asc()
    )
    return hist.withColumn("version", F.row_number().over(w).cast("int")).select(
        "ciudad_origen", "ciudad_destino", "precio", "trips", "first_start", "last_start", "version"
    )


# ---------------------------------------------------------------- overlapping trips


def overlapping_trips(m: DataFrame) -> DataFrame:
    """Per plate: trips, and trips that overlap in time another trip of the same plate.

    Two trips overlap when each starts before the other ends.  With the trips
    of a plate in order of time, a trip overlaps an earlier one if some trip so
    far ends after its start, and a later one if some trip to come starts
    before its end.  A trip that ends at or before its start stands at its end
    and can only overlap trips that last.  Trips without a plate overlap none.

    The order is cut into ranges that follow the data, so the trips of one
    plate spread over many tasks.  What lies outside a range reaches it as the
    latest end before it and the earliest start after it.
    """
    start, end = F.col("VIAJE_FECHA_INICIO"), F.col("VIAJE_FECHA_FIN")
    t = m.where(start.isNotNull() & end.isNotNull()).select(*TRIP_KEY).distinct()
    t = t.select(
        F.col("CAMION_PATENTE").alias("patente"),
        start.alias("s"),
        end.alias("e"),
        F.least(start, end).alias("at"),
        (start < end).alias("lasts"),
    ).repartitionByRange("patente", "at", "lasts")
    # Written once: another evaluation might cut the ranges elsewhere.
    ensure_checkpoint_dir(m.sparkSession)
    t = t.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()

    def passed(keys: list[str], order: list[Column]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    lasting_end = F.when(F.col("lasts"), F.col("e"))
    parts = t.groupBy("patente", "part").agg(F.max(lasting_end).alias("e"), F.min("s").alias("s"))
    outside = parts.select(
        "patente",
        "part",
        F.max("e").over(passed(["patente"], [F.asc("part")])).alias("ended_outside"),
        F.min("s").over(passed(["patente"], [F.desc("part")])).alias("starts_outside"),
    )
    order = ["at", "lasts", "row"]
    inside = t.withColumns(
        {
            "ended": F.max(lasting_end).over(passed(["patente", "part"], [F.asc(c) for c in order])),
            "starts": F.min("s").over(passed(["patente", "part"], [F.desc(c) for c in order])),
        }
    )
    meets_earlier = F.greatest("ended", "ended_outside") > F.col("s")
    meets_later = F.col("lasts") & (F.least("starts", "starts_outside") < F.col("e"))
    return (
        inside.join(outside, ["patente", "part"], "left")
        .groupBy("patente")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("patente").isNotNull() & (meets_earlier | meets_later)).alias("overlapping"),
        )
    )


# ---------------------------------------------------------------- extract profile


def extract_profile(m: DataFrame) -> DataFrame:
    """Per column: nulls, distinct non-null values and text lengths, all exact.

    Columns of one type are read in one scan and turned into pairs of column
    and value.  Pairs are counted before the shuffle, so repeats collapse
    early, and no column's values meet in one task.
    """
    columns_of = defaultdict(list)
    for column, kind in EXTRACT_COLUMNS:
        columns_of[kind].append(column)

    def profile(kind: T.DataType, columns: list[str]) -> DataFrame:
        pairs = m.unpivot([], columns, "column_name", "value").groupBy("column_name", "value")
        length = F.char_length("value") if isinstance(kind, T.StringType) else F.lit(None).cast("int")
        return pairs.agg(F.count(F.lit(1)).alias("rows")).groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )

    profiles = reduce(DataFrame.unionByName, [profile(*c) for c in columns_of.items()])
    # An empty extract still has its columns.
    names = F.explode(F.array(*[F.lit(c) for c, _ in EXTRACT_COLUMNS])).alias("column_name")
    every = m.sparkSession.range(1).select(names).join(profiles, "column_name", "left")
    return every.na.fill(0, ["nulls", "distinct_values"])
