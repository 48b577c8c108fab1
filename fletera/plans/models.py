"""Predictive models trained and scored on Spark.

* Task duration: the catalogue estimate corrected by the mean error of
  training executions with the same estimate and start hour.
* Trip fuel: litres grow in proportion to distance, so the model learns the
  median litres per km of each truck model, drawn towards the fleet-wide median
  the fewer training trips the model has, and multiplies by the route's km.

Training and scoring are distributed: each model is a grouped quantile
sketch over the training rows, joined back to the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.plans.activity import executions, trips

SPLIT_AT = "2022-01-01 00:00:00"
# Training rows at which a group's own figure weighs as much as the general one.
FLEET_WEIGHT = 30
CATALOGUE_WEIGHT = 50
QUANTILE_ACCURACY = 10000


def _split_time():
    return F.to_timestamp_ntz(F.lit(SPLIT_AT))


def task_duration_model(m: DataFrame) -> DataFrame:
    """Expected and actual days of each test execution (order time on or after the split).

    Tasks overrun their estimate more often than they fall short of it, and
    days count midnights crossed, so the hour a task starts shifts the count.
    The model adds to the estimate the mean error of training executions with
    the same estimate and start hour, drawn towards the mean error of all of
    them the fewer there are.  Executions without a start or an end have no
    duration and are left out; those without an estimate get the mean duration.
    """
    ex = executions(m).where(F.col("TAREA_FECHA_INICIO").isNotNull() & F.col("TAREA_FECHA_FIN").isNotNull())
    ex = ex.withColumns({"_hour": F.hour("TAREA_FECHA_INICIO"), "_error": F.col("dias") - F.col("estimado"), "_all": F.lit(1)})
    train = ex.where(F.col("ORDEN_TRABAJO_FECHA") < _split_time())
    test = ex.where(F.col("ORDEN_TRABAJO_FECHA") >= _split_time())
    cells = train.groupBy("estimado", "_hour").agg(F.sum("_error").alias("_errors"), F.count("_error").alias("_n"))
    general = train.groupBy("_all").agg(F.avg("_error").alias("_mean_error"), F.avg("dias").alias("_mean_days"))
    # At most 24 cells for each estimate of the catalogue, and one general row.
    scored = test.join(F.broadcast(cells), ["estimado", "_hour"], "left").join(F.broadcast(general), "_all", "left")
    none = F.lit(0)
    errors = F.coalesce("_errors", none) + CATALOGUE_WEIGHT * F.coalesce("_mean_error", none)
    error = errors / (F.coalesce("_n", none) + CATALOGUE_WEIGHT)
    prediction = F.coalesce(F.col("estimado") + error, F.col("_mean_days"), none.cast("double"))
    return scored.select(
        F.col("ORDEN_TRABAJO_FECHA").alias("orden_fecha"),
        F.col("CAMION_PATENTE").alias("patente"),
        F.col("TAREA_CODIGO").alias("tarea_id"),
        F.col("MECANICO_NRO_LEGAJO").alias("mecanico_legajo"),
        F.col("TAREA_FECHA_INICIO_PLANIFICADO").alias("fecha_planificada"),
        F.col("dias").cast("int").alias("dias_real"),
        prediction.alias("dias_predicho"),
    )


def trip_fuel_model(m: DataFrame) -> DataFrame:
    """Predicted and actual litres of each test trip (start on or after the split)."""
    t = trips(m).where(F.col("VIAJE_CONSUMO_COMBUSTIBLE").isNotNull())
    train = t.where(F.col("VIAJE_FECHA_INICIO") < _split_time())
    test = t.where(F.col("VIAJE_FECHA_INICIO") >= _split_time())
    with_km = train.where(F.col("km").isNotNull() & (F.col("km") > 0)).withColumn(
        "_ratio", F.col("VIAJE_CONSUMO_COMBUSTIBLE").cast("double") / F.col("km").cast("double")
    )
    per_model = with_km.groupBy("modelo", "marca").agg(
        F.percentile_approx("_ratio", 0.5, QUANTILE_ACCURACY).alias("_model_ratio"),
        F.count(F.lit(1)).alias("_model_trips"),
    )
    overall = with_km.agg(
        F.percentile_approx("_ratio", 0.5, QUANTILE_ACCURACY).alias("_ratio_all"),
        F.percentile_approx(F.col("VIAJE_CONSUMO_COMBUSTIBLE").cast("double"), 0.5, QUANTILE_ACCURACY).alias(
            "_fuel_all"
        ),
    ).first()
    per_pair = train.groupBy("RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO").agg(
        F.percentile_approx(F.col("VIAJE_CONSUMO_COMBUSTIBLE").cast("double"), 0.5, QUANTILE_ACCURACY).alias(
            "_pair_fuel"
        )
    )
    scored = test.join(per_model, ["modelo", "marca"], "left").join(
        per_pair, ["RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"], "left"
    )
    ratio_all = F.lit(overall["_ratio_all"]).cast("double")
    own = F.coalesce("_model_trips", F.lit(0)) / (F.coalesce("_model_trips", F.lit(0)) + FLEET_WEIGHT)
    ratio = own * F.coalesce("_model_ratio", ratio_all) + (1 - own) * ratio_all
    prediction = F.coalesce(
        F.when(F.col("km").isNotNull(), ratio * F.col("km").cast("double")),
        F.col("_pair_fuel"),
        F.lit(overall["_fuel_all"]).cast("double"),
    )
    return scored.select(
        F.col("VIAJE_FECHA_INICIO").alias("fecha_inicio"),
        F.col("CAMION_PATENTE").alias("patente"),
        F.col("CHOFER_NRO_LEGAJO").alias("chofer_legajo"),
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"),
        F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino"),
        F.col("VIAJE_CONSUMO_COMBUSTIBLE").alias("litros_real"),
        prediction.cast("double").alias("litros_predicho"),
    )

