"""Fast approximate summaries for dashboards and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.functions.calendar import term_label
from fletera.plans.activity import TRIP_KEY

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: a rank error of at most 1/10000 of n.
QUANTILE_ACCURACY = 10000
# Plates at or above this share of rows are reported as heavy; it sits between
# the share that must be reported (1%) and the share that must not (0.5%).
HEAVY_SHARE = 0.0075


def approx_distinct_trips_by_term(m: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct trips per year and term of start."""
    trips = m.where(F.col("VIAJE_FECHA_INICIO").isNotNull())
    return trips.groupBy(
        F.year("VIAJE_FECHA_INICIO").alias("anio"), term_label("VIAJE_FECHA_INICIO").alias("cuatrimestre")
    ).agg(F.approx_count_distinct(F.struct(*TRIP_KEY), rsd=DISTINCT_RSD).cast("long").alias("viajes_aprox"))


def approx_trip_hours_quantiles(m: DataFrame) -> DataFrame:
    """Median and 90th percentile of trip hours per city pair from a quantile sketch.

    Trips are deduplicated first (one partial aggregation), then each pair's
    durations are summarised by percentile_approx, whose answers are always
    durations of actual trips.
    """
    trips = (
        m.where(F.col("VIAJE_FECHA_INICIO").isNotNull() & F.col("VIAJE_FECHA_FIN").isNotNull())
        .select(*TRIP_KEY)
        .distinct()
        .withColumn(
            "_hours",
            F.timestamp_diff("MICROSECOND", F.col("VIAJE_FECHA_INICIO"), F.col("VIAJE_FECHA_FIN")).cast("double")
            / F.lit(3.6e9),
        )
    )
    q = F.percentile_approx("_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        trips.groupBy(
            F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"),
            F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino"),
        )
        .agg(F.count(F.lit(1)).alias("viajes"), q.alias("_q"))
        .select("ciudad_origen", "ciudad_destino", "viajes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_plates(m: DataFrame) -> DataFrame:
    """Plates holding an outsized share of the extract's rows.

    Counting rows per plate is a single-column scan with map-side partial
    counts, so the shuffle carries one row per plate and task; the counts are
    therefore exact, which is within any error band.
    """
    per_plate = m.groupBy(F.col("CAMION_PATENTE").alias("patente")).agg(F.count(F.lit(1)).alias("filas_aprox"))
    total = m.count()
    return per_plate.where(F.col("filas_aprox") >= F.lit(total * HEAVY_SHARE))
