"""How many units of each material the workshops will need in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.plans.activity import EXECUTION_KEY, usage_quantities
from fletera.plans.normalize import Materializer

TEST_MONTHS = 3
# Shares of a month's surprise that the forecast may take over; 1 repeats the month before.
SMOOTHING = [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0]


def monthly_units(m: DataFrame, usage: DataFrame) -> DataFrame:
    """Units used per month and material; a null material stands for executions that use none."""
    used = m.where("ORDEN_TRABAJO_FECHA is not null").select(*EXECUTION_KEY, "MATERIAL_COD").distinct()
    # Months first: the usage table then meets a few rows for each task and material.
    counts = used.groupBy(
        F.make_date(F.year("ORDEN_TRABAJO_FECHA"), F.month("ORDEN_TRABAJO_FECHA"), F.lit(1)).alias("mes"),
        "TAREA_CODIGO",
        "MATERIAL_COD",
    ).agg(F.count("*").alias("executions"))
    known = usage_quantities(usage).withColumnsRenamed({"task_code": "TAREA_CODIGO", "material_code": "MATERIAL_COD"})
    units = F.col("executions") * F.coalesce("_qty", F.lit(1))
    return (
        counts.join(known, ["TAREA_CODIGO", "MATERIAL_COD"], "left")
        .groupBy("mes", F.col("MATERIAL_COD").alias("material_codigo"))
        .agg(F.sum(units).alias("unidades"))
    )


def material_demand_forecast(m: DataFrame, usage: DataFrame, materialize: Materializer) -> DataFrame:
    """Units of each material in the last three months, used and forecast from the months before.

    The forecast is an exponentially smoothed level per material.  How quickly
    it follows new months is learned as well: each candidate forecasts every
    training month from those before it, and the one with the least squared
    error over all materials is taken.  Materials first used in the test
    months have no forecast and no row.
    """
    units = materialize(monthly_units(m, usage), "monthly_units")
    # A few dozen dates: one for each calendar month with executions.
    months = sorted((r["mes"] for r in units.select("mes").distinct().collect()), reverse=True)
    tested, trained = months[:TEST_MONTHS], months[TEST_MONTHS:]
    used = units.where("material_codigo is not null")
    if not trained:
        return used.limit(0).select(
            "material_codigo", "mes", F.col("unidades").alias("unidades_real"), F.lit(0.0).alias("unidades_previstas")
        )
    # One list for each material, with an entry for each calendar month of the training data.
    calendar = F.sequence(F.lit(trained[-1]), F.lit(trained[0]), F.expr("interval 1 month"))
    known = used.where(F.col("mes") <= trained[0]).groupBy("material_codigo")
    series = known.agg(F.map_from_entries(F.collect_list(F.struct("mes", "unidades"))).alias("units")).select(
        "material_codigo",
        F.transform(calendar, lambda day: F.coalesce(F.col("units")[day], F.lit(0)).cast("double")).alias("series"),
    )

    def follow(state: F.Column, value: F.Column) -> F.Column:
        surprise = value - state["level"]
        return F.struct(
            (state["level"] + F.col("share") * surprise).alias("level"),
            (state["error"] + surprise * surprise).alias("error"),
        )

    start = F.struct(F.get("series", F.lit(0)).alias("level"), F.lit(0.0).alias("error"))
    candidates = series.withColumn("share", F.explode(F.array(*map(F.lit, SMOOTHING)))).select(
        "material_codigo", "share", F.aggregate("series", start, follow).alias("fitted")
    )
    errors = candidates.groupBy("share").agg(F.sum("fitted.error").alias("error"))
    best = errors.orderBy("error", "share").first()["share"]
    forecast = candidates.where(F.col("share") == best).select(
        "material_codigo",
        F.explode(F.array(*map(F.lit, tested))).alias("mes"),
        F.col("fitted.level").alias("unidades_previstas"),
    )
    return forecast.join(used, ["material_codigo", "mes"], "left").select(
        "material_codigo", "mes", F.coalesce("unidades", F.lit(0)).alias("unidades_real"), "unidades_previstas"
    )
