"""Reading, writing and walking through text tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletera.session import shared_root

# Text held at once by one task, in bytes: enough to amortise numpy calls,
# small beside a worker's memory.
BLOCK_BYTES = 4 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def keep_written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Every call writes a new folder.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, *others: str) -> DataFrame:
    """The columns an operator reads; a null text counts as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *others)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit`` bytes; a longer row stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
    # Idle Python workers live on beside the next stage; they shouldn't sit on what this one needed.
    pa.default_memory_pool().release_unused()
