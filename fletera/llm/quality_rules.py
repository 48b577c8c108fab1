"""Quality rules: counts with fixed limits, then a trained classifier.

The classifier is a logistic regression over hashed word and character
n-grams.  It is fitted on a bounded sample of labelled documents, its scores
are turned into probabilities on labelled documents held out from the fit, and
whole texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.llm.tables import blocks, id_and_text, keep_written
from fletera.llm.words import WHITE, Words, mixed, ragged, sums

# Limits of the fixed rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# The classifier.  Words, word pairs and character triples each have their own
# range of 2**14 hashed features.
FEATURE_BITS = 14
FAMILIES = 3
# Labelled documents used for fitting and calibrating, at most.
MAX_LABELLED = 6000
# Reject when a document is good with a lower probability than this.
MIN_GOOD = 0.3

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    if len(codes) < 4:
        return 0
    base = int(codes.max()) + 1
    pairs = codes[:-2] * base + codes[1:-1]
    if base > 1 << 20:  # three codes no longer fit one number
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * base + codes[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[i : len(codes) - 2 + i] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return len(lines) - len(set(lines))


def rule_columns(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    n = words.counts
    repeated = np.fromiter((repeated_words(words.of(i)) for i in range(len(words))), np.int64, len(words))
    return {
        "n_words": n,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy().astype(np.int64)),
        "n_symbols": words.total(pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy().astype(np.int64)),
        "n_dup_lines": np.fromiter(map(repeated_lines, texts.to_pylist()), np.int64, len(words)),
        "n_repeat_words": repeated,
        "base_failed": (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n),
    }


class Grams:
    """Hashed n-grams of a block: features of words, of word pairs, and of the character triples in each distinct word."""

    def __init__(self, words: Words):
        self.words = words
        shift = np.uint64(64 - FEATURE_BITS)
        size = 1 << FEATURE_BITS
        hashes = words.hashes()
        self.word = (mixed(hashes) >> shift).astype(np.int64)
        ordered = hashes[words.codes]
        following = mixed(ordered[:-1] * np.uint64(3) + ordered[1:]) if len(ordered) else ordered
        self.pair = np.append((following >> shift).astype(np.int64), 0)[: len(ordered)] + size
        self.paired = np.ones(len(ordered), bool)  # the last word of a text begins no pair
        ends = words.bounds[1:]
        self.paired[ends[words.counts > 0] - 1] = False
        # " one two " as bytes: a triple centred on a space would join two words.
        line = np.frombuffer(b" " + b" ".join(words.distinct.cast(pa.binary()).to_pylist()) + b" ", np.uint8).astype(np.uint64)
        triples = line[:-2] | line[1:-1] << np.uint64(8) | line[2:] << np.uint64(16)
        inside = line[1:-1] != 32
        self.triple = (mixed(triples[inside]) >> shift).astype(np.int64) + 2 * size
        lengths = pc.binary_length(words.distinct).to_numpy().astype(np.int64)
        self.triple_bounds = np.concatenate([[0], np.cumsum(lengths)])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the weights' mean over its words, plus that over its pairs, plus that over its triples."""
        w = self.words
        triples = sums(weights[self.triple], self.triple_bounds)
        mean = lambda total, n: total / np.maximum(n, 1)
        return (
            mean(w.total(weights[self.word]), w.counts)
            + mean(sums(weights[self.pair] * self.paired, w.bounds), w.counts - 1)
            + mean(w.total(triples), w.total(np.diff(self.triple_bounds)))
        )

    def vector(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Features of text i and their values, such that a dot product with weights gives ``scores``."""
        span = slice(self.words.bounds[i], self.words.bounds[i + 1])
        codes = self.words.codes[span]
        distinct, times = np.unique(codes, return_counts=True)
        pairs = self.pair[span][self.paired[span]]
        starts = self.triple_bounds[distinct]
        lengths = self.triple_bounds[distinct + 1] - starts
        triples = self.triple[ragged(starts, lengths)]
        at = np.concatenate([self.word[distinct], pairs, triples])
        share = np.concatenate(
            [
                times / max(1, len(codes)),
                np.full(len(pairs), 1 / max(1, len(pairs))),
                np.repeat(times, lengths) / max(1, (lengths * times).sum()),
            ]
        )
        dense = np.bincount(at, share, FAMILIES << FEATURE_BITS)
        found = np.flatnonzero(dense)
        return found, dense[found]


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    intercept: float

    def good(self, grams: Grams) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * grams.scores(self.weights) + self.intercept, -500, 500)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        grams = Grams(Words(block.column("text")))
        found = [grams.vector(i) for i in range(block.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("quality"),
                block.column("held_out"),
                pa.array([x[0] for x in found], pa.list_(pa.int32())),
                pa.array([x[1] for x in found], pa.list_(pa.float64())),
            ],
            ["quality", "held_out", "at", "value"],
        )


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Fit and calibrate on at most ``max_labelled`` labelled documents.

    The sample is the labelled documents with the smallest hashed ids, so it
    doesn't depend on how the tables are stored.  A document labelled twice
    counts as its lower label.  Without labels of both kinds there is nothing
    to learn and the result is None.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .withColumn("held_out", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0)
    )
    # The sample's size is bounded, so its ids can be sent to every task.
    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "quality", "held_out")
    size = FAMILIES << FEATURE_BITS
    vector = F.udf(lambda at, value: Vectors.sparse(size, at, value), VectorUDT())
    schema = "quality double, held_out boolean, at array<int>, value array<double>"
    found = keep_written(sample.mapInArrow(_vectors, schema), "quality-sample")
    seen = {(r["held_out"], r["quality"]) for r in found.select("held_out", "quality").distinct().collect()}
    if len(seen) < 4:
        return None
    rows = found.select("quality", "held_out", vector("at", "value").alias("features")).persist()
    fit = LogisticRegression(labelCol="quality", regParam=1e-3, maxIter=40).fit(rows.where("not held_out"))
    weights = fit.coefficients.toArray()
    margin = F.udf(lambda v: Vectors.dense([float(v.dot(weights))]), VectorUDT())
    scored = rows.where("held_out").select("quality", margin("features").alias("features"))
    scale = LogisticRegression(labelCol="quality", regParam=1e-3, maxIter=40).fit(scored)
    rows.unpersist()
    return QualityModel(weights, float(scale.coefficients[0]), float(scale.intercept))


def judged(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add the rules' counts, ``base_failed``, ``good`` (a probability) and ``kept`` to every document.

    Columns of these names in ``docs`` are replaced.  A null or empty text has
    no words and so fails the rules.  Without a model the rules alone decide
    and ``good`` is null.  Repeated rows get equal verdicts.
    """
    added = T._parse_datatype_string(COUNTS + ", good double, kept boolean")
    docs = docs.drop(*added.fieldNames())
    schema = T.StructType([*docs.schema.fields, *added.fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = pc.fill_null(block.column("text"), "")
            words = Words(texts)
            new = rule_columns(texts, words)
            if model is None:
                new["good"] = pa.nulls(len(words), pa.float64())
                new["kept"] = ~new["base_failed"]
            else:
                new["good"] = model.good(Grams(words))
                new["kept"] = ~new["base_failed"] & (new["good"] >= MIN_GOOD)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *(pa.array(new[c]) for c in added.fieldNames())], [*block.schema.names, *added.fieldNames()]
            )

    return docs.mapInArrow(score, schema)
