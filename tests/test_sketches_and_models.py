from pyspark.sql import functions as F

from fletera import jobs
from fletera.plans.activity import TRIP_KEY
from fletera.sources.extract import extract_path, read_extract


def test_distinct_trip_estimates_within_five_percent(spark, medium):
    m = read_extract(spark, extract_path(medium))
    exact = {
        (r["anio"], r["cuatrimestre"]): r["n"]
        for r in m.where(F.col("VIAJE_FECHA_INICIO").isNotNull())
        .select(*TRIP_KEY).distinct()
        .groupBy(F.year("VIAJE_FECHA_INICIO").alias("anio"),
                 F.concat(((F.month("VIAJE_FECHA_INICIO") - 1) / 4).cast("int") + 1, F.lit("Q")).alias("cuatrimestre"))
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {(r["anio"], r["cuatrimestre"]): r["viajes_aprox"] for r in jobs.approx_distinct_trips_by_term(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_plates(spark, medium):
    m = read_extract(spark, extract_path(medium))
    total = m.count()
    share = {r[0]: r[1] / total for r in m.groupBy("CAMION_PATENTE").count().collect()}
    got = {r["patente"]: r["filas_aprox"] for r in jobs.approx_heavy_plates(spark, medium).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[p] >= 0.005 for p in got)
    assert all(abs(got[p] - share[p] * total) <= 0.01 * total for p in got)


def test_quantiles_are_trip_durations_near_the_rank(spark, medium):
    m = read_extract(spark, extract_path(medium))
    trips = (
        m.where(F.col("VIAJE_FECHA_INICIO").isNotNull() & F.col("VIAJE_FECHA_FIN").isNotNull())
        .select(*TRIP_KEY).distinct()
        .select(
            "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO",
            (F.timestamp_diff("MICROSECOND", F.col("VIAJE_FECHA_INICIO"), F.col("VIAJE_FECHA_FIN")) / F.lit(3.6e9)).alias("h"),
        )
        .collect()
    )
    by_pair = {}
    for o, d, h in trips:
        by_pair.setdefault((o, d), []).append(h)
    rows = jobs.approx_trip_hours_quantiles(spark, medium).collect()
    assert {(r["ciudad_origen"], r["ciudad_destino"]) for r in rows} == set(by_pair)
    for r in rows:
        hours = sorted(by_pair[(r["ciudad_origen"], r["ciudad_destino"])])
        n = len(hours)
        assert r["viajes"] == n
        for value, q in [(r["p50"], 0.5), (r["p90"], 0.9)]:
            assert any(abs(value - h) < 1e-9 for h in hours)
            below = sum(1 for h in hours if h < value - 1e-9)
            at_or_below = sum(1 for h in hours if h <= value + 1e-9)
            assert below - 0.01 * n - 1 <= q * n <= at_or_below + 0.01 * n + 1


def test_duration_model_beats_catalogue_estimate(spark, medium):
    out = jobs.task_duration_model(spark, medium)
    m = read_extract(spark, extract_path(medium))
    est = m.select(F.col("TAREA_CODIGO").alias("tarea_id"), F.col("TAREA_TIEMPO_ESTIMADO").alias("est")).distinct()
    scored = out.join(est, "tarea_id")
    err = scored.agg(
        F.avg((F.col("dias_predicho") - F.col("dias_real")) ** 2).alias("model"),
        F.avg((F.col("est") - F.col("dias_real")) ** 2).alias("catalogue"),
    ).first()
    assert err["model"] < err["catalogue"]


def test_fuel_model_beats_pair_mean(spark, medium):
    out = jobs.trip_fuel_model(spark, medium)
    m = read_extract(spark, extract_path(medium))
    trips = m.where(F.col("VIAJE_FECHA_INICIO").isNotNull() & F.col("VIAJE_CONSUMO_COMBUSTIBLE").isNotNull()).select(*TRIP_KEY).distinct()
    train = trips.where(F.col("VIAJE_FECHA_INICIO") < F.to_timestamp_ntz(F.lit("2022-01-01 00:00:00")))
    pair_mean = train.groupBy(
        F.col("RECORRIDO_CIUDAD_ORIGEN").alias("ciudad_origen"), F.col("RECORRIDO_CIUDAD_DESTINO").alias("ciudad_destino")
    ).agg(F.avg("VIAJE_CONSUMO_COMBUSTIBLE").alias("base"))
    overall = train.agg(F.avg("VIAJE_CONSUMO_COMBUSTIBLE")).first()[0]
    scored = out.join(pair_mean, ["ciudad_origen", "ciudad_destino"], "left").withColumn(
        "base", F.coalesce("base", F.lit(overall))
    )
    err = scored.agg(
        F.avg(F.abs(F.col("litros_predicho") - F.col("litros_real"))).alias("model"),
        F.avg(F.abs(F.col("base") - F.col("litros_real"))).alias("baseline"),
    ).first()
    assert err["model"] < err["baseline"]
