"""Token ids of a corpus in compressed files that can be searched as they are.

A folder holds one Parquet file per shard, and shards follow each other in the
order of doc_id.  Each row of a file is a run of documents with their ids in
one wavelet matrix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fletera.llm.encoding import ENCODED_BYTES, byte_level_encoder
from fletera.llm.tables import blocks, id_and_text
from fletera.llm.wavelet import WaveletMatrix

SCHEMA = "shard int, run int, n_tokens long, bits int, doc_ids array<long>, lengths array<long>, planes binary, ones binary"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode all documents, end each with ``end_id``, and write them to ``folder``, which must be new.

    A null text counts as an empty one and gives the end id alone.  Documents
    without an id come first, and rows that share an id are ordered by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        for i, block in enumerate(blocks(batches, limit=ENCODED_BYTES)):
            ids = encoder.encode(block.column("text"))
            matrix = WaveletMatrix.build(np.frombuffer(end.join([*ids, b""]), "<u4"))
            row = {
                "shard": shard,
                "run": i,
                "n_tokens": matrix.n,
                "bits": matrix.bits,
                "doc_ids": block.column("doc_id").to_pylist(),
                "lengths": [len(x) // 4 + 1 for x in ids],
                "planes": matrix.planes.tobytes(),
                "ones": matrix.ones.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "zstd").parquet(folder)


_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("run", pa.int32()),
        ("n_tokens", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.binary()),
        ("ones", pa.binary()),
    ]
)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    """The rows of token files, each with its matrix."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            planes, ones = np.frombuffer(row.pop("planes"), np.uint8), np.frombuffer(row.pop("ones"), np.uint32)
            yield row, WaveletMatrix(row["n_tokens"], row["bits"], planes, ones)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: per document its start in the corpus, n_tokens and ids_crc32."""
    files = spark.read.schema(SCHEMA).parquet(folder)
    names = ["shard", "run", "doc_id", "at", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in matrices(batches):
            ids = matrix.all()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            digests = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]] * n, pa.int32()),
                    pa.array([row["run"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array(digests, pa.int64()),
                ],
                names,
            )

    found = files.mapInArrow(read, "shard int, run int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # Ids before each run: first those of earlier shards, then those of earlier runs of its shard.
    earlier = lambda line: F.coalesce(F.sum("n_tokens").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = files.select("shard", "run", "n_tokens")
    shards = runs.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select("shard", earlier(Window.orderBy("shard")).alias("before_shard"))
    runs = runs.select("shard", "run", earlier(Window.partitionBy("shard").orderBy("run")).alias("before_run"))
    starts = runs.join(shards, "shard")
    start = F.col("before_shard") + F.col("before_run") + F.col("at")
    return found.join(starts, ["shard", "run"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def occurrences(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every place of a token: doc_id and the token's place in that document, looked up without unpacking the files."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in matrices(batches):
            ends = np.cumsum(row["lengths"])
            places = np.array(matrix.places(token), np.int64)
            which = np.searchsorted(ends, places, side="right")
            starts = (ends - row["lengths"])[which]
            ids = [row["doc_ids"][i] for i in which]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places - starts)], ["doc_id", "place"])

    return spark.read.schema(SCHEMA).parquet(folder).mapInArrow(find, "doc_id long, place long")
