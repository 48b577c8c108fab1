"""End-to-end warehouse jobs: load the model, build the star, publish reports.

Each job validates first, then writes every table of its layer into a fresh
run folder and commits the run, so a stopped job leaves nothing visible and a
rerun from the extract replaces every output.  Each tier is written and read
back before the next one uses it, which keeps plans short and means the wide
extract is scanned once per table that needs it, never once per report.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fletera.plans import late, reports
from fletera.plans.normalize import DRIVER, LOAD_STEPS, MECHANIC, TABLES, NormalizedModel
from fletera.plans.star import STAR_TABLES, Star
from fletera.plans.validate import require_valid
from fletera.sources.extract import EXTRACT_SCHEMA
from fletera.sources.warehouse import Warehouse, WarehouseRun

MODEL_LAYER = "model"
STAR_LAYER = "star"
AUDIT_TABLE = "audit"

# Star tables written partitioned by term, so a term can be pruned or replaced alone.
TERM_PARTITIONED = {"fact_maintenance", "fact_trip"}

# What the audits count, where it isn't all rows of a table: employees by role, and the
# trip fact's rows that received a revenue, as the legacy warehouse counts the rows of its
# revenue update.
AUDITED = {
    "employee": {"employee_driver": f"tipo = '{DRIVER}'", "employee_mechanic": f"tipo = '{MECHANIC}'"},
    "fact_trip": {"fact_trip": "revenue_matched"},
}


# Tables that depend only on tables of earlier tiers; each tier's tables are
# written by concurrent Spark jobs.
LOAD_TIERS = [
    ["route", "brand", "package_type", "order_status", "material", "task_type", "workshop", "employee", "employee_type"],
    ["truck_model", "task", "task_material"],
    ["truck"],
    ["trip", "work_order"],
    ["trip_package", "order_task"],
]


# The tables each table looks its keys up in.
LOOKS_UP = {
    "truck_model": ["brand"],
    "task": ["task_type"],
    "task_material": ["material"],
    "truck": ["truck_model"],
    "trip": ["route", "truck"],
    "work_order": ["order_status", "workshop", "truck"],
    "trip_package": ["package_type", "trip", "route", "truck"],
    "order_task": ["work_order", "truck", "task", "employee"],
}


def run_concurrently(actions, workers: int = 9) -> list:
    """Run independent Spark actions from driver threads so their jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


def build_tables(model: NormalizedModel, names: list[str]) -> None:
    """Build tables of ``model`` and those they look keys up in, each tier's at the same time."""
    needed, todo = set(), list(names)
    while todo:
        name = todo.pop()
        needed.add(name)
        todo += LOOKS_UP.get(name, [])
    for tier in LOAD_TIERS:
        run_concurrently([lambda n=n: model.table(n) for n in tier if n in needed])


@dataclass
class LoadResult:
    model: NormalizedModel
    audit: DataFrame
    run: WarehouseRun


def _count_rows(dfs: dict[str, DataFrame], order: list[str]) -> DataFrame:
    parts = [dfs[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def _write_counted(run: WarehouseRun, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and count its rows for the audit on the way."""
    return run.write(df, name, partition_by, AUDITED.get(name, {name: "true"}))


def _write_audit(run: WarehouseRun, steps: list[str]) -> DataFrame:
    """Write the number of rows that each step of this run has written; no table is read for it."""
    rows = [(step, run.rows[step]) for step in sorted(steps)]
    audit = run.warehouse.spark.createDataFrame(rows, "table_name string, row_count long")
    return run.write(audit.coalesce(1), AUDIT_TABLE)


def load_model(
    extract: DataFrame, warehouse: Warehouse, validate: bool = True, model_class: type = NormalizedModel
) -> LoadResult:
    """Validate the extract, write the 17 normalized tables and the load audit.

    Raises ExtractRuleError naming the tables before anything is written.
    ``model_class`` chooses the matching rules (the legacy warehouse's, or full-tuple).
    """
    if validate:
        require_valid(extract)
    run = warehouse.begin()
    model = model_class(extract, materialize=lambda df, name: _write_counted(run, df, name))
    build_tables(model, [name for tier in LOAD_TIERS for name in tier])
    audit = _write_audit(run, LOAD_STEPS)
    run.commit(MODEL_LAYER)
    run.commit(AUDIT_TABLE)
    return LoadResult(model, audit, run)


def stored_model(extract: DataFrame, warehouse: Warehouse) -> NormalizedModel:
    """The latest committed normalized model, read back from the warehouse."""
    return NormalizedModel.from_tables(extract, warehouse.read_all(MODEL_LAYER, TABLES))


@dataclass
class StarResult:
    star: Star
    audit: DataFrame
    run: WarehouseRun


def build_star(model: NormalizedModel, warehouse: Warehouse) -> StarResult:
    """Write the eight dimensions and two facts and the star audit, which replaces the load audit."""
    run = warehouse.begin()
    star = Star(model)
    dims = ["dim_task", "dim_route", "dim_workshop", "dim_brand", "dim_model", "dim_truck", "dim_age_band", "dim_term"]
    for name, df in zip(dims, run_concurrently([lambda n=n: _write_counted(run, star.table(n), n) for n in dims])):
        star.__dict__[name] = df
    facts = {"fact_maintenance": "fact_maintenance_keys", "fact_trip": "fact_trip_keys"}
    done = run_concurrently(
        [lambda n=n, a=a: _write_counted(run, getattr(star, a), n, ["id_tiempo"]) for n, a in facts.items()]
    )
    for (name, attr), df in zip(facts.items(), done):
        star.__dict__[attr] = df
    audit = _write_audit(run, STAR_TABLES)
    manifest = {name: [{"root": run.path(name), "terms": None}] for name in STAR_TABLES}
    run.commit(STAR_LAYER, json.dumps(manifest))
    run.commit(AUDIT_TABLE)
    return StarResult(star, audit, run)


def star_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per star table stored in parts of several runs; the trip fact counts rows with a revenue."""
    counts = dict(tables)
    counts["fact_trip"] = tables["fact_trip"].where(F.col("revenue_matched"))
    return _count_rows(counts, STAR_TABLES)


def read_parts(spark: SparkSession, parts: list[dict]) -> DataFrame:
    """Union of table parts; a part may be limited to some terms (partition pruning applies)."""
    frames = []
    for part in parts:
        df = spark.read.parquet(part["root"])
        if "id_tiempo" in df.columns:
            df = df.withColumn("id_tiempo", F.col("id_tiempo").cast("long"))
        if part.get("terms") is not None:
            df = df.where(F.col("id_tiempo").isin(part["terms"]))
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def star_manifest(warehouse: Warehouse) -> dict:
    return json.loads(warehouse.marker(STAR_LAYER)["manifest"])


def stored_star(model: NormalizedModel, warehouse: Warehouse) -> Star:
    star = Star(model)
    manifest = star_manifest(warehouse)
    for name in STAR_TABLES:
        df = read_parts(warehouse.spark, manifest[name])
        key = name + "_keys" if name.startswith("fact_") else name
        star.__dict__[key] = df
    return star


def publish_reports(star: Star, spark: SparkSession) -> dict[str, DataFrame]:
    """Register the six reports as temporary views under their names."""
    views = {}
    for name, fn in reports.REPORTS.items():
        df = fn(star)
        df.createOrReplaceTempView(name)
        views[name] = spark.table(name)
    return views


def refresh(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Normalize, build the star, publish the reports; returns each report's row count."""
    spark = extract.sparkSession
    loaded = load_model(extract, warehouse)
    built = build_star(loaded.model, warehouse)
    views = publish_reports(built.star, spark)
    return _count_rows(views, list(reports.REPORTS)).withColumnRenamed("table_name", "report_name")


LATE_ROWS = "accepted_late_rows"
# Marks the late rows that the run itself has added.
LATEST = "added_last"
QUARANTINE = "quarantine"


@dataclass
class MergeResult:
    model: NormalizedModel
    audit: DataFrame
    quarantined: DataFrame
    accepted: DataFrame
    run: WarehouseRun


def _previous_late_rows(warehouse: Warehouse) -> DataFrame | None:
    """Late rows accepted by earlier merges into the latest model, if any."""
    run_dir = warehouse.run_dir(warehouse.latest(MODEL_LAYER))
    try:
        return warehouse.spark.read.schema(EXTRACT_SCHEMA).parquet(f"{run_dir}/{LATE_ROWS}")
    except AnalysisException:
        return None


def merge_late(extract: DataFrame, batch: DataFrame, warehouse: Warehouse, cumulative: bool = True) -> MergeResult:
    """Add a late batch to the latest committed model, keeping existing ids.

    Writes the quarantined rows with their reason, the updated 17 tables, the
    accumulated accepted late rows and the load audit in one new run.  A batch
    applied twice is all re-sends the second time, so nothing changes.  With
    ``cumulative=False`` the batch replaces the late rows merged before (it
    must then hold all of them), which lets a stream re-evaluate every late
    row received so far.

    A batch that comes on top only adds to the loaded tables, and so isn't
    joined by all loaded rows; one that replaces others has every table rebuilt.
    """
    previous = _previous_late_rows(warehouse) if cumulative else None
    loaded = extract if previous is None else extract.unionByName(previous)
    old = stored_model(extract, warehouse)
    run = warehouse.begin()
    quarantined = run.write(late.quarantine(loaded, batch, old.employee if cumulative else None), QUARANTINE)
    added = late.accepted(loaded, batch, quarantined)
    flagged = added.withColumn(LATEST, F.lit(True))
    if previous is not None:
        flagged = previous.withColumn(LATEST, F.lit(False)).unionByName(flagged)
    written = run.write(flagged, LATE_ROWS)
    all_late = written.drop(LATEST)
    merged_rows = extract.unionByName(all_late)

    def rebuilt(df: DataFrame, name: str) -> DataFrame:
        return _write_counted(run, late.with_old_ids(df, old, name), name)

    def grown(df: DataFrame, name: str) -> DataFrame:
        lookups = LOOKS_UP.get(name, [])
        again = late.rows_matching_new(loaded, old, model, [n for n in lookups if n in has_new])
        rematched = None
        if again is not None:
            rematched = NormalizedModel.from_tables(again, {n: model.table(n) for n in lookups}).table(name)
        table = _write_counted(run, late.grown(old.table(name), df, rematched, name), name)
        if name in late.MATCHED_ON and run.rows[name] > old.table(name).count():
            has_new.add(name)
        return table

    # Later tables look their keys up in the written ones, and so refer to the ids that were kept.
    has_new: set[str] = set()
    if cumulative:
        model = NormalizedModel(written.where(LATEST).drop(LATEST), materialize=grown)
    else:
        model = NormalizedModel(merged_rows, materialize=rebuilt)
    build_tables(model, TABLES)
    model = NormalizedModel.from_tables(merged_rows, {name: model.table(name) for name in TABLES})
    audit = _write_audit(run, LOAD_STEPS)
    run.commit(MODEL_LAYER)
    run.commit(AUDIT_TABLE)
    return MergeResult(model, audit, quarantined, all_late, run)
