"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.llm.ranking import with_position
from fletera.llm.tables import keep_written


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal documents into ``shards`` parts of equal row count and equal mixture.

    The rows of every source are shuffled by a seeded hash and ranked; a row's
    rank as a fraction of its source's size places it on a line from 0 to 1 on
    which every source is spread evenly.  Cutting the line into runs of equally
    many rows gives shards whose row counts differ by one at most and whose
    share of each source is that of the whole table, to within a row or two.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32,
    shard, and slot (the row's place in its shard, from 0).  A null text has no
    bytes, rows without a source are a source of their own, and rows without an
    id or repeated rows are dealt like any other.  An empty table gives no rows.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        "source",
        # Never null, and apart from every real name.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"),
    )
    rows = keep_written(rows, "shard-rows")
    total = rows.count()
    # A signed 64-bit hash as a fraction: evenly spread, and in the order of the hash.
    spread = F.col("shuffled") / F.lit(2.0**64) + F.lit(0.5)
    tie = ["shuffled", "doc_id", "text_crc32"]
    ranked = with_position(rows, spread, tie, by=["stratum"], name="rank")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    placed = ranked.join(sizes, "stratum").withColumn("place", (F.col("rank") + 0.5) / F.col("stratum_rows"))
    placed = keep_written(placed.drop("rank", "stratum_rows"), "shard-places")
    line = with_position(placed, F.col("place"), ["place", "stratum", *tie], name="at")
    # Row i of n belongs to shard floor(i * shards / n); a shard begins at the first such i.
    cut = line.withColumn("shard", F.expr(f"cast(at * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return cut.select("doc_id", "source", "size", "text_crc32", "shard", (F.col("at") - first).alias("slot"))
