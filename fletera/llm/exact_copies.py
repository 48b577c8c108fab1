"""Groups of documents whose texts are equal once every run of white space is one space.

Grace hash deduplication.  Records are dealt by hash to buckets, and each bucket
goes through a table with open addressing that compares whole texts.  A table
holds a bounded amount of text: records that find neither an equal text nor room
are written out, and the next pass deals them to new buckets by another hash.
Before the first pass each input partition goes through a table of its own, so a
text reaches its bucket once for each partition, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.llm.tables import id_and_text, keep_written

# Text that one table may hold, in bytes; a longer text has a table to itself.
TABLE_BYTES = 64 << 20

# Runs of white space other than a single space.
RUNS = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


class TextTable:
    """The rows of the first occurrence of each text; collisions go to the next free slot."""

    def __init__(self, room: int):
        self.room = room
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.rows: list[int] = []

    def _slot(self, key: int, text: bytes) -> int:
        mask = len(self.slots) - 1
        at = key & mask
        while (entry := self.slots[at]) >= 0 and not (self.hashes[entry] == key and self.texts[entry] == text):
            at = (at + 1) & mask
        return at

    def first(self, key: int, text: bytes, row: int) -> int | None:
        """The row that brought this text first, ``row`` itself if it is new, None if there is no room for it."""
        at = self._slot(key, text)
        if self.slots[at] >= 0:
            return self.rows[self.slots[at]]
        if self.rows and len(text) > self.room:
            return None
        self.room -= len(text)
        self.slots[at] = len(self.rows)
        self.hashes.append(key)
        self.texts.append(text)
        self.rows.append(row)
        if 2 * len(self.rows) > len(self.slots):
            self._grow()
        return row

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, key in enumerate(self.hashes):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


def _looked_up(batches: Iterable[pa.RecordBatch], room: int, local: bool) -> Iterator[pa.RecordBatch]:
    """Add ``first`` to each record and drop the texts that no later pass needs.

    In a ``local`` pass a record without room stands for itself and every first
    occurrence goes on; otherwise only records without room do.
    """
    table = TextTable(room)
    for batch in batches:
        rows, texts = batch.column("row"), batch.column("text")
        keys = batch.column("hash").to_pylist()
        found = list(map(table.first, keys, texts.cast(pa.binary()).to_pylist(), rows.to_pylist()))
        first = pa.array(found, pa.int64())
        if local:
            first = pc.coalesce(first, rows)
        onward = pc.equal(first, rows) if local else pc.is_null(first)
        kept = pc.if_else(onward, texts, pa.scalar(None, texts.type))
        rest = [batch.column(name) for name in batch.schema.names if name not in ("text", "first")]
        names = [name for name in batch.schema.names if name not in ("text", "first")]
        yield pa.RecordBatch.from_arrays([*rest, first, kept], [*names, "first", "text"])


def _first_of_all(records: DataFrame, table_bytes: int) -> DataFrame:
    """Each record's ``row`` with the ``first`` row of the same text among all records."""
    settled = None
    depth = 0
    while (size := records.agg(F.sum("size")).first()[0]) is not None:
        buckets = 2 * size // table_bytes + 1
        dealt = records.select("row", "hash", "size", "text").repartition(buckets, F.xxhash64(F.lit(depth), "hash"))
        passed = dealt.mapInArrow(
            partial(_looked_up, room=table_bytes, local=False), "row long, hash long, size long, first long, text string"
        )
        passed = keep_written(passed, f"copies-pass-{depth}")
        found = passed.where("first is not null").select("row", "first")
        settled = found if settled is None else settled.union(found)
        records = passed.where("first is null")
        depth += 1
    return records.select("row", "first") if settled is None else settled


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document with the group of equal texts it belongs to; one of each group is ``kept``.

    Returns doc_id, keep_id (the smallest id of the group), group_size, kept and
    text_sha256 (of the text with single spaces).  A null text counts as an empty
    one.  Repeated rows count as copies, so of rows that share the smallest id one
    stays.  Missing ids come after all others: keep_id is null only where a whole
    group has none.  An empty table gives an empty result; other columns are ignored.
    """
    texts = id_and_text(docs).withColumn("text", F.regexp_replace("text", RUNS, " "))
    records = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.xxhash64("text").alias("hash"),
        (F.octet_length("text") + 1).cast("long").alias("size"),
        "text",
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, text_sha256 string, hash long, size long, first long, text string"
    # Row numbers depend on how the table was read, so they count only as written.
    local = keep_written(records.mapInArrow(partial(_looked_up, room=table_bytes, local=True), schema), "copies-in-partitions")

    rows = local.select("row", "doc_id", "text_sha256", F.col("first").alias("local"))
    firsts = _first_of_all(local.where("first = row"), table_bytes).withColumnRenamed("row", "local")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("least")
    # One row per text and input partition, then one per text.
    parts = rows.groupBy("local").agg(least, F.count("*").alias("copies")).join(firsts, "local")
    groups = parts.groupBy("first").agg(F.min("least").alias("stays"), F.sum("copies").alias("group_size"))
    of_parts = parts.select("local", "first").join(groups, "first").select("local", "stays", "group_size")
    return rows.join(of_parts, "local").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )
