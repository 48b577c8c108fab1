"""Employee numbers and task codes that arrive with contradicting attributes.

Spark keeps the versions of each key as the state of a streaming aggregation and
hands on a key only when a batch changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fletera.plans.normalize import EMPLOYEE_ATTRS
from fletera.sources.extract import EXTRACT_SCHEMA, read_extract

TASK_ATTRS = {"descripcion": "TAREA_DESCRIPCION", "tipo": "TIPO_TAREA", "tiempo_estimado": "TAREA_TIEMPO_ESTIMADO"}


def _version(attributes: dict[str, Column]) -> Column:
    """Attributes with their values as text, so that all tables' versions have one type."""
    return F.array(*[F.struct(F.lit(k).alias("campo"), v.cast("string").alias("valor")) for k, v in attributes.items()])


def key_versions(m: DataFrame) -> DataFrame:
    """What each row says about its driver, mechanic and task: tabla, clave and version."""
    claims = []
    for prefix, role in (("CHOFER", "CHOFER"), ("MECANICO", "MECANICO")):
        own = {"tipo": F.lit(role), **{name: F.col(f"{prefix}_{suffix}") for name, suffix in EMPLOYEE_ATTRS}}
        claims.append(F.struct(F.lit("employee").alias("tabla"), F.col(f"{prefix}_NRO_LEGAJO").alias("clave"), _version(own).alias("version")))
    code = F.when(F.col("TIPO_TAREA").isNotNull(), F.col("TAREA_CODIGO"))
    task = _version({name: F.col(column) for name, column in TASK_ATTRS.items()})
    claims.append(F.struct(F.lit("task").alias("tabla"), code.alias("clave"), task.alias("version")))
    return m.select(F.inline(F.array(*claims))).where("clave is not null")


def seen_versions(m: DataFrame) -> DataFrame:
    return key_versions(m).groupBy("tabla", "clave").agg(F.collect_set("version").alias("seen"))


def conflicting(versions: DataFrame) -> DataFrame:
    """Keys that were ``seen`` in several versions, with their number and the attributes in which they differ."""
    fields = F.array_distinct(F.flatten("seen"))
    names = F.transform(fields, lambda f: f["campo"])
    several = F.filter(F.array_distinct(names), lambda name: F.size(F.filter(names, lambda other: other == name)) > 1)
    return versions.where(F.size("seen") > 1).select(
        "tabla", "clave", F.size("seen").cast("long").alias("versiones"), F.array_sort(several).alias("campos")
    )


def stream_key_conflicts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Report contradicting keys while extract files arrive in ``source_dir``; returns all found so far.

    Each batch stores the keys whose versions it changed under its own number, and a
    batch run again after a stop replaces what it had stored.  A key's latest report
    counts.
    """
    read_extract(spark, source_dir)  # refuses a file without a declared column
    stream = spark.readStream.schema(EXTRACT_SCHEMA).parquet(source_dir)
    versions = seen_versions(stream)
    reports = f"{work_dir}/conflicts"

    def store(changed: DataFrame, batch_id: int) -> None:
        numbered = conflicting(changed).withColumn("batch_id", F.lit(batch_id))
        writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(reports)

    query = (
        versions.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "tabla string, clave long, versiones long, campos array<string>, batch_id long"
    latest = F.max_by(F.struct("versiones", "campos"), "batch_id").alias("ultimo")
    return spark.read.schema(schema).parquet(reports).groupBy("tabla", "clave").agg(latest).select("tabla", "clave", "ultimo.*")
