"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return
documents with their columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletera.llm.credentials import without_secrets
from fletera.llm.importance import resampled
from fletera.llm.jaccard_join import near_duplicates
from fletera.llm.jobs import labels, vocabulary
from fletera.llm.packing import packed
from fletera.llm.quality_rules import judged, train
from fletera.llm.tables import documents, keep_written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or that the trained classifier rejects."""
    return judged(docs, train(docs, labels(spark, data_dir))).where("kept").select(docs.columns)


def target_like_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards good text leaves out."""
    return resampled(docs, labels(spark, data_dir)).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    Rows are told apart by id and text together, so two texts that share an id are
    judged each by itself, rows without an id like all others, and of rows that
    repeat exactly one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    stay = keep_written(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count(), "distinct-rows")
    once = rows.join(stay.where("count = 1"), "_row", "left_semi")
    # Only texts that repeat with their id are shuffled.
    repeated = rows.join(stay.where("count > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.union(repeated).select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets; n_chars follows the new text."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packed(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("quality classifier", target_like_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = keep_written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
