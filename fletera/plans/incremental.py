"""Refresh the star after a late batch by rewriting only the terms it touches.

A term is touched when the merged model holds a new or changed row whose fact
lands in it: a new trip, a trip whose packages changed, a new task execution,
an execution of a task that gained a material, any row of the late batch, or
a term the calendar did not have before.  Every other term's fact rows are
left where they are; the star's manifest keeps pointing at them, and the
touched terms point at the new run's partitions.  Dimension tables keep their
rows and ids; new rows are appended as a new part.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.functions.calendar import term_label
from fletera.plans import warehouse as W
from fletera.plans.late import keep_ids
from fletera.plans.star import Star
from fletera.sources.warehouse import Warehouse

DIMENSIONS = ["dim_task", "dim_route", "dim_workshop", "dim_brand", "dim_model", "dim_truck", "dim_age_band", "dim_term"]
FACTS = {"fact_maintenance": "fact_maintenance_keys", "fact_trip": "fact_trip_keys"}


def _terms_of(df: DataFrame, ts: str) -> DataFrame:
    return df.where(F.col(ts).isNotNull()).select(F.year(ts).alias("anio"), term_label(ts).alias("cuatrimestre"))


def _terms_of_rows(accepted: DataFrame) -> DataFrame:
    """Terms of the late rows themselves, found in one pass."""
    ends = F.array("VIAJE_FECHA_INICIO", "VIAJE_FECHA_FIN", "TAREA_FECHA_FIN")
    return _terms_of(accepted.select(F.explode(ends).alias("_ts")), "_ts").distinct()


def touched_terms(old: Star, new: Star, accepted: DataFrame) -> DataFrame:
    """(anio, cuatrimestre) of every term whose facts can differ between ``old`` and ``new``.

    The tables are compared only where the late rows leave a term of the calendar untouched.
    """
    om, nm = old.model, new.model
    own = accepted.sparkSession.createDataFrame(_terms_of_rows(accepted).collect(), "anio int, cuatrimestre string")
    if new.dim_term.join(own, ["anio", "cuatrimestre"], "left_anti").isEmpty():
        return own
    parts = [own]
    new_trips = nm.trip.join(om.trip.select("id"), "id", "left_anti")
    parts.append(_terms_of(new_trips, "fecha_fin"))
    before = om.trip_package.select("id", F.col("paquete_cantidad").alias("_before"), F.lit(True).alias("_known"))
    changed_packages = nm.trip_package.join(before, "id", "left").where(
        F.col("_known").isNull() | ~F.col("paquete_cantidad").eqNullSafe(F.col("_before"))
    )
    trips_with_changes = nm.trip.join(
        changed_packages.select(F.col("viaje_id").alias("id")).distinct(), "id", "left_semi"
    )
    parts.append(_terms_of(trips_with_changes, "fecha_fin"))
    new_exec = nm.order_task.join(om.order_task.select("id"), "id", "left_anti")
    parts.append(_terms_of(new_exec, "fecha_fin_real"))
    new_bridge = nm.task_material.join(om.task_material.select("id"), "id", "left_anti").select("tarea_id").distinct()
    parts.append(_terms_of(nm.order_task.join(new_bridge, "tarea_id", "left_semi"), "fecha_fin_real"))
    parts.append(new.dim_term.join(old.dim_term.select("id_tiempo"), "id_tiempo", "left_anti").select("anio", "cuatrimestre"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_star(extract: DataFrame, batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge ``batch`` into the model, then refresh the star's touched terms; returns the star audit."""
    spark = extract.sparkSession
    old_model = W.stored_model(extract, warehouse)
    old = W.stored_star(old_model, warehouse)
    manifest = W.star_manifest(warehouse)
    merged = W.merge_late(extract, batch, warehouse)
    new = Star(merged.model)

    kept_terms = keep_ids(new.dim_term, old.dim_term, ["cuatrimestre", "anio"], key="id_tiempo").drop("_new_id")
    run = warehouse.begin()
    dim_term = run.write(kept_terms, "_dim_term_all")
    new.__dict__["dim_term"] = dim_term

    touched = touched_terms(old, new, merged.accepted)
    touched_ids = [
        r["id_tiempo"]
        for r in dim_term.join(F.broadcast(touched), ["anio", "cuatrimestre"], "left_semi").select("id_tiempo").collect()
    ]

    tables: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        current = new.table(name) if name != "dim_term" else dim_term
        key = "id_tiempo" if name == "dim_term" else "id"
        added = current.join(old.table(name).select(key), key, "left_anti")
        parts = list(manifest[name])
        if added.limit(1).count():
            run.write(added, name)
            parts.append({"root": run.path(name), "terms": None})
        manifest[name] = parts
        tables[name] = W.read_parts(spark, parts)

    for name, attr in FACTS.items():
        fresh = getattr(new, attr).where(F.col("id_tiempo").isin(touched_ids))
        parts = []
        for part in manifest[name]:
            terms = part["terms"]
            if terms is None:
                terms = [r[0] for r in W.read_parts(spark, [part]).select("id_tiempo").distinct().collect()]
            keep = [t for t in terms if t not in set(touched_ids)]
            if keep:
                parts.append({"root": part["root"], "terms": keep})
        if touched_ids:
            run.write(fresh, name, partition_by=["id_tiempo"])
            parts.append({"root": run.path(name), "terms": None})
        manifest[name] = parts
        tables[name] = W.read_parts(spark, parts)

    audit = run.write(W.star_audit(tables), W.AUDIT_TABLE)
    run.commit(W.STAR_LAYER, json.dumps(manifest))
    run.commit(W.AUDIT_TABLE)
    return audit



