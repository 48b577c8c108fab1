"""Prices for booked trips, taken from trips already driven."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["origen", "destino"]


def price_planned_trips(m: DataFrame, planned: DataFrame) -> DataFrame:
    """Each booking with the route price in force when it starts, and the start of the trip it comes from.

    That is the price of the pair's latest trip that started by then, the highest
    one if several did.  Bookings without a start or a city, or before the first
    trip of their pair, get no price.

    Prices and bookings pass by in one order of time.  Each pair is worked through
    month by month, and a month hands one price on to the next, so a busy pair
    spreads over many tasks and no booking is joined with its possible prices.
    """
    prices = m.dropna(subset=["RECORRIDO_PRECIO", "VIAJE_FECHA_INICIO", "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"])
    prices = prices.groupBy(
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("origen"),
        F.col("RECORRIDO_CIUDAD_DESTINO").alias("destino"),
        F.col("VIAJE_FECHA_INICIO").alias("momento"),
    ).agg(F.max("RECORRIDO_PRECIO").alias("precio"))
    prices = prices.select(*PAIR, "momento", F.struct(F.col("momento").alias("desde"), "precio").alias("vigente"), F.lit(None).cast("long").alias("trip_id"))
    bookings = planned.select(
        F.col("origin_city").alias("origen"),
        F.col("destination_city").alias("destino"),
        F.col("planned_start").alias("momento"),
        F.lit(None).cast(prices.schema["vigente"].dataType).alias("vigente"),
        "trip_id",
    )
    whole = F.col("origen").isNotNull() & F.col("destino").isNotNull() & F.col("momento").isNotNull()
    line = prices.union(bookings.where(whole)).withColumn("mes", F.trunc("momento", "month"))
    months = line.groupBy(*PAIR, "mes").agg(F.max("vigente").alias("ultimo"))
    earlier = Window.partitionBy(*PAIR).orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*PAIR, "mes", F.last("ultimo", ignorenulls=True).over(earlier).alias("heredado"))
    # A price counts from its very moment on: the range frame takes in all rows of one moment.
    so_far = Window.partitionBy(*PAIR, "mes").orderBy("momento").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = line.withColumn("propio", F.max("vigente").over(so_far)).where("trip_id is not null").join(months, [*PAIR, "mes"])
    priced = priced.select("trip_id", F.coalesce("propio", "heredado").alias("vigente"))
    return priced.union(bookings.where(~whole).select("trip_id", "vigente")).select(
        "trip_id", "vigente.precio", F.col("vigente.desde").alias("precio_fecha")
    )
