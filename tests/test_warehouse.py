import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera import jobs
from fletera.plans import incremental, normalize
from fletera.plans import warehouse as W
from fletera.plans.normalize import PRESENTERS, NormalizedModel
from fletera.plans.star import Star
from fletera.plans.validate import ExtractRuleError
from fletera.sources.extract import extract_path, late_extract_path, read_extract
from fletera.sources.warehouse import Warehouse


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def audit_dict(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_load_audit_matches_tables(spark, small):
    extract = read_extract(spark, extract_path(small))
    wh = fresh_warehouse(spark)
    audit = audit_dict(W.load_model(extract, wh).audit)
    assert len(audit) == 18
    model = NormalizedModel(extract)
    for table, present in PRESENTERS.items():
        n = present(model).count()
        if table == "employee":
            assert audit["employee_driver"] + audit["employee_mechanic"] == n
        else:
            assert audit[table] == n, table


def test_rows_are_counted_as_they_are_written(spark):
    run = fresh_warehouse(spark).begin()
    rows = spark.range(100).repartition(7)
    back = run.write(rows, "numbers", count={"all": "true", "low": "id < 10", "none": "id is null"})
    assert back.count() == 100
    assert run.rows == {"all": 100, "low": 10, "none": 0}
    run.write(rows.where("id < 0"), "empty", count={"empty": "true"})
    run.write(spark.createDataFrame([], "id long"), "nothing", count={"nothing": "true"})
    run.write(rows.withColumn("part", F.col("id") % 3), "parts", ["part"], {"parts": "part = 0"})
    assert run.rows == {"all": 100, "low": 10, "none": 0, "empty": 0, "nothing": 0, "parts": 34}


def test_rerun_replaces_outputs(spark, small):
    extract = read_extract(spark, extract_path(small))
    wh = fresh_warehouse(spark)
    first = W.load_model(extract, wh)
    second = W.load_model(extract, wh)
    assert audit_dict(first.audit) == audit_dict(second.audit)
    assert wh.latest(W.MODEL_LAYER) == second.run.run_id
    ids = lambda run: sorted(r[0] for r in spark.read.parquet(run.path("route")).select("id").collect())
    assert ids(first.run) == ids(second.run)


def test_rule_breaking_extract_is_rejected_before_writing(spark, small):
    late = read_extract(spark, late_extract_path(small))
    wh = fresh_warehouse(spark)
    with pytest.raises(ExtractRuleError) as err:
        W.load_model(late, wh)
    assert "trip" in str(err.value) or "order_task" in str(err.value) or "employee" in str(err.value)
    with pytest.raises(Exception):
        wh.latest(W.MODEL_LAYER)


def test_merge_keeps_ids_and_is_idempotent(spark, small):
    extract = read_extract(spark, extract_path(small))
    late = read_extract(spark, late_extract_path(small))
    wh = fresh_warehouse(spark)
    loaded = W.load_model(extract, wh)
    first = W.merge_late(extract, late, wh)
    assert sorted(first.run.written) == sorted([*W.TABLES, W.QUARANTINE, W.LATE_ROWS, W.AUDIT_TABLE])  # each once
    second = W.merge_late(extract, late, wh)
    assert audit_dict(first.audit) == audit_dict(second.audit)
    fresh = audit_dict(W.load_model(extract.unionByName(first.accepted), fresh_warehouse(spark)).audit)
    assert audit_dict(first.audit) == fresh
    cols = ["ciudad_origen", "ciudad_destino", "precio", "kms"]
    before = loaded.model.route.select("id", *cols)
    after = first.model.route.select(F.col("id").alias("id_after"), *cols)
    joined = before.join(after, [before[c].eqNullSafe(after[c]) for c in cols])
    assert joined.count() == before.count()
    assert joined.where(F.col("id") != F.col("id_after")).count() == 0


def _shown(model, table):
    """The rows of a table as reports show them, without its own ids."""
    df = PRESENTERS[table](model)
    if table != "task":
        df = df.drop("id")
    return sorted(str(tuple(r)) for r in df.collect())


def test_late_rows_match_loaded_ones_as_in_a_fresh_load(spark, small):
    extract = read_extract(spark, extract_path(small))
    trip = extract.where("PAQUETE_DESCRIPCION is not null").orderBy("VIAJE_FECHA_INICIO", "CAMION_PATENTE").limit(1)
    work = extract.where("MATERIAL_COD is not null").orderBy("ORDEN_TRABAJO_FECHA", "CAMION_PATENTE").limit(1)

    def changed(row, column, value):
        return row.withColumn(column, F.expr(value).cast(extract.schema[column].dataType))

    # Made up for the test: each late row repeats a loaded one but for a single value.
    trips = [
        changed(trip, "RECORRIDO_PRECIO", "RECORRIDO_PRECIO + 1"),
        changed(trip, "CAMION_NRO_MOTOR", "'another motor'"),
        changed(trip, "PAQUETE_PESO_MAX", "PAQUETE_PESO_MAX + 1"),
        changed(trip, "PAQUETE_CANTIDAD", "PAQUETE_CANTIDAD + 1"),
        changed(trip, "MARCA_CAMION_MARCA", "'another brand'"),
    ]
    works = [
        changed(work, "MATERIAL_PRECIO", "MATERIAL_PRECIO + 1"),
        changed(work, "TALLER_TELEFONO", "TALLER_TELEFONO + 1"),
        changed(work, "ORDEN_TRABAJO_ESTADO", "'another status'"),
        changed(work, "TAREA_CODIGO", "999999"),
        changed(trip, "PAQUETE_CANTIDAD", "PAQUETE_CANTIDAD + 2"),
    ]
    wh = fresh_warehouse(spark)
    before = W.load_model(extract, wh).model
    for batch in [trips, works]:
        merged = W.merge_late(extract, reduce(DataFrame.unionByName, batch), wh)
    assert merged.accepted.count() == len(trips) + len(works)
    fresh = W.load_model(extract.unionByName(merged.accepted), fresh_warehouse(spark))
    assert audit_dict(merged.audit) == audit_dict(fresh.audit)
    for table in PRESENTERS:
        assert _shown(merged.model, table) == _shown(fresh.model, table), table
        key = "legajo" if table == "employee" else "id"
        after = merged.model.table(table).select(key)
        assert after.distinct().count() == after.count(), table
        assert before.table(table).join(after, key, "left_anti").isEmpty(), table


def test_merge_builds_packages_without_all_loaded_rows(spark, small, monkeypatch):
    extract = read_extract(spark, extract_path(small))
    wh = fresh_warehouse(spark)
    W.load_model(extract, wh)
    built_from = []
    build = normalize.trip_packages
    monkeypatch.setattr(normalize, "trip_packages", lambda m, *tables: built_from.append(m.count()) or build(m, *tables))
    merged = W.merge_late(extract, read_extract(spark, late_extract_path(small)), wh)
    assert built_from[0] == merged.accepted.count() > 0
    assert sum(built_from) < extract.count()  # the loaded rows that match new lookup rows come on top


def _facts_by_term(star: Star):
    terms = star.dim_term.select("id_tiempo", "anio", "cuatrimestre")
    out = {}
    for name, attr in incremental.FACTS.items():
        df = getattr(star, attr).join(terms, "id_tiempo").drop("id_tiempo")
        out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


def test_incremental_refresh_equals_full_rebuild(spark, small):
    extract = read_extract(spark, extract_path(small))
    late = read_extract(spark, late_extract_path(small))
    wh = fresh_warehouse(spark)
    W.build_star(W.load_model(extract, wh).model, wh)
    audit = audit_dict(incremental.refresh_star(extract, late, wh))
    merged = W.stored_model(extract, wh)
    full = W.build_star(merged, fresh_warehouse(spark))
    assert audit == audit_dict(full.audit)
    refreshed = W.stored_star(merged, wh)
    assert _facts_by_term(refreshed) == _facts_by_term(full.star)


def test_audit_is_that_of_the_last_job(spark, small):
    extract = read_extract(spark, extract_path(small))
    wh = fresh_warehouse(spark)
    current = lambda: wh.read(W.AUDIT_TABLE, W.AUDIT_TABLE).count()
    loaded = W.load_model(extract, wh)
    assert current() == 18
    W.build_star(loaded.model, wh)
    assert current() == 10
    W.load_model(extract, wh)
    assert current() == 18


def test_jobs_see_a_replaced_extract(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extract = read_extract(spark, extract_path(small))
    extract.write.parquet(extract_path(folder))
    before = jobs.route_table(spark, folder).count()
    routes = ["RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"]
    one = extract.where("RECORRIDO_CIUDAD_ORIGEN is not null").select(routes).first()
    left = extract.where((F.col(routes[0]) == one[0]) & (F.col(routes[1]) == one[1]))
    left.write.mode("overwrite").parquet(extract_path(folder))
    after = jobs.route_table(spark, folder)
    assert before > after.count() == after.distinct().count() > 0
    assert {tuple(r) for r in after.select("ciudad_origen", "ciudad_destino").collect()} == {tuple(one)}


def test_stored_model_looks_its_run_up_once(spark, small, monkeypatch):
    extract = read_extract(spark, extract_path(small))
    wh = fresh_warehouse(spark)
    loaded = W.load_model(extract, wh)
    looked_up = []
    monkeypatch.setattr(wh, "latest", lambda layer: looked_up.append(layer) or loaded.run.run_id)
    assert W.stored_model(extract, wh).route.count() == loaded.model.route.count()
    assert looked_up == [W.MODEL_LAYER]
