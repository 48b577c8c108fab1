"""Phrases whose words occur together more often than apart.

Relational mining of phrases by length.  The occurrences of phrases of one length
are a relation sorted by place, written as one row for each block of text: for
every place the number of the phrase that starts there.  Joining it with itself at
adjacent places gives the phrases one word longer.  They are counted over all
blocks, and only the frequent ones return to the blocks, by a join on the block,
before the next length.  No count, word list or block passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletera.llm.tables import blocks, keep_written
from fletera.llm.words import Words

LONGEST = 3
LEAST = 10
BEST = 2000

# A phrase is left out when at least this percentage of its occurrences lie inside one longer phrase.
COVERED = 50

SHARES = 256

# Bytes that end a piece of text, bytes between words, and lower case for A to Z only.
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_GAPS = _ENDS | np.isin(np.arange(256), list(b" \t"))
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[_GAPS] = ord(" ")


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct keys in order: each key's number, the distinct keys and how often each occurs.

    In order, neighbouring rows share their first phrase and take less room on disk.
    """
    numbers, distinct = pd.factorize(keys)
    order = np.argsort(distinct)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    numbers = place[numbers]
    return numbers, distinct[order], np.bincount(numbers, minlength=len(distinct))


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of single words, block by block, and each block's counts of words by language.

    A block gives one row with ``places`` and one row without for each distinct word.
    """
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(blocks(batches)):
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        gap = _GAPS[raw]
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
        if not len(starts):
            continue
        words = Words(pa.array([_PLAIN[raw].tobytes()], pa.binary()).cast(pa.string()))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        of_text = np.searchsorted(np.cumsum(lengths), starts, "right")
        languages = batch.column("lang").dictionary_encode()
        language = languages.indices.to_numpy()[of_text].astype(np.int64)
        places, keys, counts = _numbered(language * len(words.distinct) + words.codes)
        piece = np.searchsorted(np.flatnonzero(_ENDS[raw]), starts)
        # A place without a word parts the pieces.
        places = np.insert(places, np.flatnonzero(np.diff(piece)) + 1, -1).astype(np.int32)
        block = task + number
        yield _as_rows(
            block,
            places,
            counts,
            lang=languages.dictionary.take(pa.array(keys // len(words.distinct))),
            word=words.distinct.take(pa.array(keys % len(words.distinct))),
        )


def _packed(places: np.ndarray) -> bytes:
    """Places as bytes: first the low byte of each, then the next ones, which hardly vary and so compress well."""
    return (places.astype(np.int32) + 1).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel() - 1


def _as_rows(block: int, places: np.ndarray, counts: np.ndarray, **keys: pa.Array) -> pa.RecordBatch:
    n = len(counts)
    columns = {
        "block": pa.array(np.full(n + 1, block)),
        "places": pa.array([_packed(places)] + [None] * n, pa.binary()),
        "number": pa.array(np.arange(-1, n, dtype=np.int32)),
        "count": pa.array(np.concatenate([[0], counts]).astype(np.int64)),
    }
    for name, values in keys.items():
        columns[name] = pa.concat_arrays([pa.nulls(1, values.type), values])
    return pa.RecordBatch.from_pydict(columns)


def _longer(block: pa.Table, frequent: pa.Table) -> pa.Table:
    """Join a block's occurrences with themselves at adjacent places, frequent phrases only."""
    places = _unpacked(block.column("places")[0].as_py())
    # The last entry answers for places without a phrase, which hold -1.
    ids = np.full(places.max() + 2, -1, np.int64)
    ids[frequent.column("number").to_numpy()] = frequent.column("id").to_numpy()
    counts_here = ids[places] >= 0
    both = np.flatnonzero(counts_here[:-1] & counts_here[1:])
    keys = places[both].astype(np.int64) * len(ids) + places[both + 1]
    numbers, keys, counts = _numbered(keys)
    longer = np.full(len(places), -1, np.int32)
    longer[both] = numbers
    of_block = block.column("block")[0].as_py()
    rows = _as_rows(of_block, longer, counts, first=pa.array(ids[keys // len(ids)]), last=pa.array(ids[keys % len(ids)]))
    return pa.Table.from_batches([rows])


_OCCURRENCES = "block long, places binary, number int, count long"


def _frequent(found: DataFrame, keys: list[str], least: int, name: str) -> DataFrame:
    """The blocks' phrases that occur ``least`` times over all blocks, with that total as ``a``.

    A phrase has one row a block, so totals and rows come from one shuffle.
    """
    total = F.sum("count").over(Window.partitionBy(*keys))
    rows = found.where("places is null").select("block", "number", *keys, total.alias("a"))
    return keep_written(rows.where(F.col("a") >= least), name)


def _extended(found: DataFrame, frequent: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences one word longer than ``found``, where both phrases they overlap with are frequent; not yet written."""
    back = frequent.join(phrases.select("id", *keys), keys).select(F.col("block").alias("of"), "number", "id")
    places = found.where("places is not null").select("block", "places")
    joined = places.groupBy("block").cogroup(back.groupBy("of"))
    return joined.applyInArrow(_longer_or_nothing, f"{_OCCURRENCES}, first long, last long")


def _longer_or_nothing(block: pa.Table, frequent: pa.Table) -> pa.Table:
    if block.num_rows and frequent.num_rows:
        return _longer(block, frequent)
    nothing = pa.array([], pa.int64())
    return pa.Table.from_batches([_as_rows(0, np.zeros(0, np.int32), np.zeros(0, np.int64), first=nothing, last=nothing)]).slice(1)


def _weakest_cut(before: Column, after: Column, a: Column) -> Column:
    """The cut with the least score: score, cut and the frequencies of both parts."""
    whole = lambda c: c.cast("decimal(14,0)")

    def cut(parts: Column, i: Column) -> Column:
        l, r = parts["before"], parts["after"]
        score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (whole(a) * whole(a)), whole(l) * whole(r))
        return F.struct(score.alias("score"), i.alias("cut"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.arrays_zip(before.alias("before"), after.alias("after")), cut))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language.

    Words lie between blanks, phrases between punctuation marks and line ends; A to
    Z count in lower case.  A phrase occurs at least ``least`` times (``a``).  Its
    score is a * a / (l * r) in millionths, where l and r are the frequencies of the
    two parts at its weakest cut.  Phrases that occur mostly inside one longer
    phrase are left out.  Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score.

    A null text counts as an empty one and a null language as ``und``.  Repeated rows
    count each time.  Texts without words, and an empty table, give no rows; other
    columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = keep_written(texts.mapInArrow(_words, f"{_OCCURRENCES}, lang string, word string"), "words-by-place")
    totals = found.where("places is null").groupBy("lang").agg(F.sum("count").alias("n"))
    none = F.array().cast("array<bigint>")
    keys = ["lang", "word"]
    frequent = _frequent(found, keys, least, "words-frequent")
    phrases = frequent.groupBy(*keys).agg(F.first("a").alias("a")).select(
        F.monotonically_increasing_id().alias("id"),
        "lang",
        "word",
        F.col("word").alias("phrase"),
        "a",
        none.alias("before"),
        none.alias("after"),
    )
    candidates = []
    # Ids count only as written.
    phrases = keep_written(phrases, "frequent-words")
    for length in range(2, longest + 1):
        found = _extended(found, frequent, phrases, keys)
        keys = ["first", "last"]
        if length < longest:
            found = keep_written(found, f"occurrences-{length}")
            frequent = _frequent(found, keys, least, f"occurrences-{length}-frequent")
            longer = frequent.groupBy(*keys).agg(F.first("a").alias("a"))
        else:  # No longer phrases need the places of these, only their totals count.
            totalled = found.where("places is null").groupBy(*keys).agg(F.sum("count").alias("a"))
            longer = totalled.where(F.col("a") >= least)
        start = phrases.select(
            F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), "before", F.col("a").alias("start_a")
        )
        end = phrases.select(F.col("id").alias("last"), F.col("word"), "after", F.col("a").alias("end_a"))
        longer = longer.join(start, "first").join(end, "last").select(
            F.monotonically_increasing_id().alias("id"),
            "first",
            "last",
            "lang",
            "word",
            F.concat_ws(" ", "start", "word").alias("phrase"),
            "a",
            F.concat("before", F.array("start_a")).alias("before"),
            F.concat(F.array("end_a"), "after").alias("after"),
        )
        longer = keep_written(longer, f"phrases-{length}")
        if length > 2:
            candidates.append(_uncovered(phrases, longer))
        phrases = longer
    candidates.append(phrases.select("lang", "phrase", "a", "before", "after"))
    scored = candidates[0]
    for more in candidates[1:]:
        scored = scored.unionByName(more)
    scored = scored.withColumn("weakest", _weakest_cut(F.col("before"), F.col("after"), F.col("a")))
    scored = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored
    # The best of each share of a language first, so that no task sorts a whole language.
    for share in (F.pmod(F.hash("phrase"), F.lit(SHARES)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
        ranked = ranked.withColumn("share", share).withColumn("rank", place).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def _uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that don't mostly occur inside one phrase of the next length; still longer ones are rarer."""
    inside = longer.select(F.col("first").alias("id"), F.col("a").alias("most"))
    inside = inside.union(longer.select("last", "a")).groupBy("id").agg(F.max("most").alias("most"))
    apart = F.col("most").isNull() | (100 * F.col("most") < COVERED * F.col("a"))
    return phrases.join(inside, "id", "left").where(apart).select("lang", "phrase", "a", "before", "after")
