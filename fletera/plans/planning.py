"""Jobs for planning trucks and workshops: empty moves, service intervals, weekly load.

A plate's history is worked through day by day: windows order the rows of one
plate and day, and what a day hands on to the next is one row.  So a plate
that holds a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fletera.functions.calendar import days_between
from fletera.plans.activity import EXECUTION_KEY, TRIP_KEY
from fletera.plans.network import shortest_route_km


def empty_repositioning(m: DataFrame) -> DataFrame:
    """Moves without load from one trip's destination to the plate's next origin, with their distance.

    One row per (desde, hasta): moves, shortest distance over the route
    network (null if no way is known) and their product.  Trips lacking a city
    are left out.
    """
    order = ["VIAJE_FECHA_INICIO", "VIAJE_FECHA_FIN", "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"]
    located = m.dropna(subset=["VIAJE_FECHA_INICIO", "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"])
    trips = located.select(*TRIP_KEY).distinct().withColumn("dia", F.to_date("VIAJE_FECHA_INICIO"))
    of_day = Window.partitionBy("CAMION_PATENTE", "dia").orderBy(*order)
    of_plate = Window.partitionBy("CAMION_PATENTE").orderBy("dia")
    # Where each plate stood when a day with trips began.
    days = trips.groupBy("CAMION_PATENTE", "dia").agg(F.max(F.struct(*order)).alias("ultimo"))
    days = days.select("CAMION_PATENTE", "dia", F.lag("ultimo.RECORRIDO_CIUDAD_DESTINO").over(of_plate).alias("ayer"))
    moves = (
        trips.withColumn("antes", F.lag("RECORRIDO_CIUDAD_DESTINO").over(of_day))
        .join(days, ["CAMION_PATENTE", "dia"])
        .select(F.coalesce("antes", "ayer").alias("desde"), F.col("RECORRIDO_CIUDAD_ORIGEN").alias("hasta"))
        .where("desde != hasta")
        .groupBy("desde", "hasta")
        .agg(F.count("*").alias("traslados"))
    )
    ways = shortest_route_km(m).select(F.col("origen").alias("desde"), F.col("destino").alias("hasta"), "km_min")
    return moves.join(ways, ["desde", "hasta"], "left").withColumn("km_vacios", F.col("traslados") * F.col("km_min"))


def service_intervals(m: DataFrame) -> DataFrame:
    """Days, trips and distance of each truck between services of the same task type.

    An interval reaches from the end of the service before, included, to the
    end of this one, excluded; a plate's first service of a type has none.
    Trips are never joined with intervals: running totals at both ends give
    the difference.
    """
    services = (
        m.where("ORDEN_TRABAJO_FECHA is not null and TIPO_TAREA is not null and TAREA_FECHA_FIN is not null")
        .select(
            F.col("CAMION_PATENTE").alias("patente"),
            F.col("TIPO_TAREA").alias("tipo_tarea"),
            F.col("TAREA_FECHA_FIN").alias("fecha_servicio"),
        )
        .distinct()
    )
    trips = m.where("VIAJE_FECHA_INICIO is not null").groupBy(*TRIP_KEY).agg(F.max("RECORRIDO_KM").alias("km"))
    starts = trips.select(
        F.col("CAMION_PATENTE").alias("patente"),
        F.col("VIAJE_FECHA_INICIO").alias("momento"),
        F.lit(1).alias("viajes"),
        F.coalesce("km", F.lit(0)).alias("km"),
    )
    ends = services.select("patente", F.col("fecha_servicio").alias("momento"), F.lit(0).alias("viajes"), F.lit(0).alias("km"))
    moments = starts.union(ends).groupBy("patente", "momento").agg(F.sum("viajes").alias("viajes"), F.sum("km").alias("km"))
    moments = moments.withColumn("dia", F.to_date("momento"))
    days = moments.groupBy("patente", "dia").agg(F.sum("viajes").alias("viajes"), F.sum("km").alias("km"))

    def earlier(column: str, keys: list[str], order: str) -> F.Column:
        line = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(line), F.lit(0))

    before = days.select("patente", "dia", *[earlier(c, ["patente"], "dia").alias(f"{c}_ayer") for c in ("viajes", "km")])
    today = moments.select("patente", "dia", "momento", *[earlier(c, ["patente", "dia"], "momento").alias(c) for c in ("viajes", "km")])
    totals = today.join(before, ["patente", "dia"]).select(
        "patente",
        F.col("momento").alias("fecha_servicio"),
        (F.col("viajes") + F.col("viajes_ayer")).alias("viajes"),
        (F.col("km") + F.col("km_ayer")).alias("km"),
    )
    of_type = Window.partitionBy("patente", "tipo_tarea").orderBy("fecha_servicio")
    since = lambda c: (F.col(c) - F.lag(c).over(of_type)).alias(c)
    return services.join(totals, ["patente", "fecha_servicio"]).select(
        "patente",
        "tipo_tarea",
        "fecha_servicio",
        days_between(F.lag("fecha_servicio").over(of_type), "fecha_servicio").alias("dias"),
        since("viajes"),
        since("km"),
    )


def workshop_capacity_by_week(m: DataFrame) -> DataFrame:
    """Task executions in progress and mechanics busy per workshop and week, weeks beginning on Monday.

    An execution counts in every week it touches.  Those without workshop,
    start or end, or ending before they start, are left out.
    """
    done = m.dropna(subset=["ORDEN_TRABAJO_FECHA", "TALLER_MAIL", "TAREA_FECHA_INICIO", "TAREA_FECHA_FIN"])
    done = done.where("TAREA_FECHA_INICIO <= TAREA_FECHA_FIN").select(*EXECUTION_KEY).distinct()
    monday = lambda c: F.date_sub(F.to_date(c), F.weekday(c))
    weeks = F.sequence(monday("TAREA_FECHA_INICIO"), monday("TAREA_FECHA_FIN"), F.expr("interval 7 days"))
    busy = done.select(F.col("TALLER_MAIL").alias("taller_mail"), "MECANICO_NRO_LEGAJO", F.explode(weeks).alias("semana"))
    # Mechanics first, so that a large workshop's executions are summed before they meet.
    by_mechanic = busy.groupBy("taller_mail", "semana", "MECANICO_NRO_LEGAJO").agg(F.count("*").alias("n"))
    return by_mechanic.groupBy("taller_mail", "semana").agg(
        F.sum("n").alias("ejecuciones"), F.count("MECANICO_NRO_LEGAJO").alias("mecanicos")
    )
