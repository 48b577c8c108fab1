"""Structured Streaming jobs over extract files arriving in a folder.

Each job reads the folder as a file stream (no watermark, so late rows are never
dropped) and hands every micro-batch to ``foreachBatch``.  A micro-batch holds all
files that have arrived since the last one, so the work of bringing a result up to
date is done once for them, into however many files their writer cut the rows.  Spark's streaming checkpoint records which
files each batch covers, so a restarted query runs the unfinished batch again with
the same files; its rows then replace the partitions it had written, and are neither
lost nor counted twice.

The trip and maintenance results read and write only the terms a batch
touches, because every row of a trip (or of an execution) falls in the term of
its own end time.  The model jobs rebuild the model from all rows received.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fletera.functions.calendar import term_label
from fletera.plans import corrected as C
from fletera.plans import warehouse as W
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA, check_files
from fletera.sources.warehouse import NoCommittedRun, Warehouse


TERM = "_term"


class BatchTable:
    """Rows of micro-batches under ``root``, in one partition for each batch and period.

    A batch that runs again after a stop covers the same files, so it replaces the
    partitions it had written.  ``term`` is a text that names the period a row belongs
    to; readers of a few periods read only those.  With ``kept``, only these columns
    are stored, and the others read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = EXTRACT_SCHEMA,
        term: Column | None = None,
        kept: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = schema.fieldNames()
        self.kept = self.names if kept is None else kept
        self.schema = StructType([*schema.fields]).add("batch_id", "long").add(TERM, "string")
        self.term = F.lit(None).cast("string") if term is None else term

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch."""
        rows = df.select(*self.kept).withColumns({"batch_id": F.lit(batch_id), TERM: self.term})
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", TERM).parquet(self.root)

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.root)
        except AnalysisException:  # no batch yet
            return self.spark.createDataFrame([], self.schema)

    def rows(self, terms: list[str] | None = None) -> DataFrame:
        """Every stored row, repeats included; with ``terms``, those of these periods."""
        found = self._stored()
        return (found if terms is None else found.where(F.col(TERM).isin(terms))).select(*self.names)

    def terms(self, batch_id: int) -> list[str]:
        """The periods that a stored batch has rows of."""
        return [r[0] for r in self._stored().where(F.col("batch_id") == batch_id).select(TERM).distinct().collect()]

    def latest(self) -> DataFrame:
        """For each period, the rows of the last batch that has any."""
        found = self._stored()
        last = found.groupBy(TERM).agg(F.max("batch_id").alias("batch_id"))
        return found.join(last, [TERM, "batch_id"], "left_semi").select(*self.names)


def stream_folder(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    used: list[str] = EXTRACT_NAMES,
) -> None:
    """Process every file now in ``source_dir`` as a stream and wait for it to finish.

    A batch holds the ``used`` columns.  They are chosen here, since each use of a
    batch reads all columns that it holds.  A file that lacks a declared column fails the stream, naming the column.
    """
    stream = (
        spark.readStream.schema(EXTRACT_SCHEMA)
        .parquet(source_dir)
        .select(*used, F.col("_metadata.file_path").alias("_file"))
    )

    def checked(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("_file").distinct().collect()
        check_files(spark, [r[0] for r in files], EXTRACT_SCHEMA)
        on_batch(batch.drop("_file"), batch_id)

    query = (
        stream.writeStream.foreachBatch(checked)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _keep_current(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    end: str,
    used: list[str],
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep ``compute``'s result current while files arrive; returns it as it is at the end.

    ``compute`` must give rows with ``anio`` and ``cuatrimestre`` that depend
    only on the ``used`` columns of extract rows whose ``end`` falls in that
    term.  A batch therefore reads and writes the terms of its own rows alone,
    and only these columns and rows are stored.
    """
    term = F.concat_ws("-", F.year(end), term_label(end))
    arrived = BatchTable(spark, f"{work_dir}/rows", term=term, kept=used)
    schema = compute(spark.createDataFrame([], EXTRACT_SCHEMA)).schema
    result = BatchTable(spark, f"{work_dir}/result", schema, F.concat_ws("-", "anio", "cuatrimestre"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.put(batch.where(F.col(end).isNotNull()), batch_id)
        result.put(compute(arrived.rows(arrived.terms(batch_id))), batch_id)

    stream_folder(spark, source_dir, f"{work_dir}/checkpoint", on_batch, used)
    return result.latest()


def stream_trip_fact(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Keep the corrected trip fact current while extract files arrive; returns the final fact."""
    return _keep_current(spark, source_dir, work_dir, "VIAJE_FECHA_FIN", C.TRIP_FACT_COLUMNS, C.fact_trip_corrected)


def stream_maintenance_cost(spark: SparkSession, source_dir: str, work_dir: str, usage: DataFrame) -> DataFrame:
    """Keep maintenance cost per plate, year, term and workshop current while files arrive."""

    def compute(rows: DataFrame) -> DataFrame:
        return C.maintenance_cost_corrected(C.maintenance_totals(C.finished_executions(rows, usage)))

    return _keep_current(spark, source_dir, work_dir, "TAREA_FECHA_FIN", C.MAINTENANCE_COST_COLUMNS, compute)


def stream_model_ingest(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Load the normalized model from extract files as they arrive; returns the final load audit.

    After each batch the model is rebuilt from all rows received into a new
    warehouse run (validation included), so the model always equals a batch
    load of the rows received so far.
    """
    arrived = BatchTable(spark, f"{work_dir}/rows")
    wh = Warehouse(spark, f"{work_dir}/warehouse")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.put(batch, batch_id)
        W.load_model(arrived.rows(), wh)

    stream_folder(spark, source_dir, f"{work_dir}/checkpoint", on_batch)
    return wh.read(W.MODEL_LAYER, W.AUDIT_TABLE)


def stream_late_batches(spark: SparkSession, extract: DataFrame, late_dir: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load ``extract``, then merge late files as they arrive; returns (load audit, quarantined rows).

    Every batch re-evaluates the rules over all late rows received so far, so
    the outcome does not depend on the order or grouping of the files, and a
    replayed batch changes nothing.
    """
    arrived = BatchTable(spark, f"{work_dir}/late_rows")
    wh = Warehouse(spark, f"{work_dir}/warehouse")
    try:
        wh.latest(W.MODEL_LAYER)
    except NoCommittedRun:  # else a stopped stream goes on, and the model holds its late rows
        W.load_model(extract, wh)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.put(batch, batch_id)
        W.merge_late(extract, arrived.rows(), wh, cumulative=False)

    stream_folder(spark, late_dir, f"{work_dir}/checkpoint", on_batch)
    return wh.read(W.MODEL_LAYER, W.AUDIT_TABLE), wh.read(W.MODEL_LAYER, W.QUARANTINE)
