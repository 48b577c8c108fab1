"""The operators applied to a data folder, one function per job.

Each takes (spark, data_dir) and covers the whole ``documents`` table.  Jobs
that tokenize look for the vocabulary files in ``tokenizers``, by default the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletera.llm.byte_bpe import round_trip
from fletera.llm.collocations import collocations
from fletera.llm.credentials import found_secrets
from fletera.llm.exact_copies import exact_copies
from fletera.llm.fingerprints import fingerprints
from fletera.llm.importance import resampled
from fletera.llm.jaccard_join import near_duplicates
from fletera.llm.packing import packed
from fletera.llm.quality_rules import judged, train
from fletera.llm.sharding import interleaved_shards
from fletera.llm.tables import documents, id_and_text
from fletera.llm.token_files import token_digests, write_token_files
from fletera.session import shared_root

SHARDS = 16
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and whether it is good enough to train on."""
    docs = documents(spark, data_dir)
    found = judged(id_and_text(docs), train(docs, labels(spark, data_dir)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "good")


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likelihood ratio between good and all text, and whether it was drawn."""
    docs = documents(spark, data_dir)
    return resampled(docs.select("doc_id", "text"), labels(spark, data_dir)).select("doc_id", "log_weight", "gumbel", "kept")


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; row counts of shards differ by one at most.

    Adding a shard deals all documents anew, so there is no grown_shard.
    """
    dealt = interleaved_shards(documents(spark, data_dir), SHARDS)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, data_dir))


def searchable_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and return what reading them back gives."""
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, data_dir), vocabulary("byte_bpe_50k.json", tokenizers), END_ID, folder)
    return token_digests(spark, folder)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited text and to the next document."""
    return fingerprints(documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and decoded bytes."""
    return round_trip(documents(spark, data_dir), vocabulary("byte_bpe_50k.tiktoken", tokenizers))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, and spans as kind:start:end."""
    found = found_secrets(documents(spark, data_dir))
    alone = F.filter("spans", lambda s: s["alone"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(alone, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(alone), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return packed(documents(spark, data_dir), vocabulary("word_bpe_49k.json", tokenizers))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its exact copies, and whether it is the one that stays."""
    return exact_copies(documents(spark, data_dir))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(documents(spark, data_dir))
