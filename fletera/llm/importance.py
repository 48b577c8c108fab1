"""Choosing the documents of a raw corpus that resemble a target, by importance resampling.

Two generative models of hashed word n-grams are counted: one over the whole
raw corpus, one over target texts.  A document's weight is the ratio of its
likelihoods.  Adding Gumbel noise to the logarithms and taking the greatest k
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.llm.tables import blocks, id_and_text, keep_written
from fletera.llm.words import Words, mixed, sums

# Hashed words and word pairs, each with as many buckets.
BUCKETS = 1 << 14
# Target texts that the target model is counted over, at most.
MAX_TARGET = 20_000
# Words and pairs a bucket of the target model starts with on average, spread as in the raw corpus.
PRIOR = 5.0


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and of every word with the one before it (a text's first word with none)."""
    hashes = words.hashes()[words.codes]
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
    before[words.bounds[:-1][words.counts > 0]] = 0
    bucket = lambda x: (mixed(x) % np.uint64(BUCKETS)).astype(np.int64)
    return bucket(hashes), bucket(before * np.uint64(3) + hashes) + BUCKETS


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's share of the rows: one row with all buckets."""
    total = np.zeros(2 * BUCKETS, np.int64)
    for block in blocks(batches):
        for found in _features(Words(block.column("text"))):
            total += np.bincount(found, minlength=2 * BUCKETS)
    filled = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])], ["bucket", "n"])


def counted(docs: DataFrame) -> np.ndarray:
    """Counts of all buckets over all documents; tasks and shuffle hold sums only."""
    totals = id_and_text(docs).select("text").mapInArrow(_totals, "bucket int, n long")
    counts = np.zeros(2 * BUCKETS)
    for row in totals.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's probability in the target over that in the raw corpus.

    The target's counts are smoothed towards the raw corpus, so a bucket that
    neither model has seen weighs nothing.
    """
    target, raw = target.reshape(2, -1), raw.reshape(2, -1) + 0.01
    raw = raw / raw.sum(1, keepdims=True)
    prior = PRIOR * BUCKETS * raw
    target = (target + prior) / (target + prior).sum(1, keepdims=True)
    return np.log(target / raw).ravel()


def with_weight(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the logarithm of a document's likelihood ratio, to every document.

    Words and pairs overlap, so each of the two counts half.  A text without
    words has weight 0: nothing speaks for or against it.
    """
    docs = docs.drop("log_weight")
    schema = T.StructType([*docs.schema.fields, T.StructField("log_weight", T.DoubleType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(pc.fill_null(block.column("text"), ""))
            one, two = _features(words)
            total = sums((ratio[one] + ratio[two]) / 2, words.bounds).astype(float).round(6)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(total)], schema.names)

    return docs.mapInArrow(weigh, schema)


def greatest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th greatest value of a column, exactly, by counting ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 4096
        part = F.least(F.lit(4095), F.floor((F.col(column) - low) / width))
        inside = rows.where(F.col(column).between(low, high))
        counts = inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b"))
        for row in counts.orderBy(F.desc("part")).collect():
            if row["n"] >= k:
                break
            k -= row["n"]
        low, high = row["a"], row["b"]
    return high


def resampled(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Add ``log_weight``, ``gumbel`` (the weight with its noise) and ``kept`` to every document.

    The target is at most MAX_TARGET documents labelled good, those with the
    smallest hashed ids.  ``k`` documents are kept; by default the share of the
    table that its labelled documents suggest is good.  Noise depends on the
    seed, id and text only; rows that tie with the last one drawn are kept too,
    repeated rows among them.  A null text counts as empty and weighs 0.  Where no
    document is labelled good, all weigh 0 and all are kept.  An empty table gives
    no rows.
    """
    docs = docs.drop("log_weight", "gumbel", "kept")
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = marks.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGET).select("doc_id")
    # MAX_TARGET ids at most, so they can be sent to every task.
    target = docs.join(F.broadcast(keep_written(chosen, "target-ids")), "doc_id", "left_semi")
    ratio = log_ratio(counted(target), counted(docs))
    uniform = F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64) + F.lit(0.5)
    noise = -F.log(-F.log(F.greatest(F.lit(1e-18), F.least(F.lit(1 - 1e-15), uniform))))
    weighed = with_weight(docs, ratio).withColumn("gumbel", F.col("log_weight") + noise)
    rows = keep_written(weighed.select("doc_id", "log_weight", "gumbel"), "document-weights")
    if k is None:
        good = rows.select("doc_id").join(marks, "doc_id").agg(F.avg("quality")).first()[0]
        k = round(rows.count() * (good or 1))
    last = greatest(rows, "gumbel", k) if k else None
    return weighed.withColumn("kept", F.lit(False) if last is None else F.col("gumbel") >= F.lit(last))
