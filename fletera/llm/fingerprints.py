"""Document fingerprints whose likeness follows edit distance.

A text is the set of its runs of eight characters, each numbered by its
occurrence.  Under each of 64 orders the two least members are taken, put back
into text order and hashed together.  Such a hash survives only if both members
do and keep their order, so moved passages count as edits, which a plain
MinHash would not notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fletera.llm.tables import blocks, id_and_text, keep_written
from fletera.llm.words import mixed

RUN = 8
HASHES = 64
# Members ranked at once under all orders, which bounds the memory a long text takes.
CHUNK = 4096

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_PLACE_BITS = np.uint64(24)


def _runs(text: str) -> np.ndarray:
    """A hash of each run of RUN characters; a shorter text is one run."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    chars = np.pad(chars, (0, max(0, RUN - len(chars))))
    step, base = 1, 0x9E3779B97F4A7C15
    while step < RUN:  # runs of 2, 4, then 8
        chars = chars[:-step] * np.uint64(base) + chars[step:]
        step, base = step * 2, base * base % (1 << 64)
    return mixed(chars)


def _numbered(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs with their occurrence numbers, and their places, in no special order."""
    if len(runs) < 1 << int(_PLACE_BITS):
        # Hash and place in one number: sorting these is much faster than ordering indices.
        both = np.sort(runs >> _PLACE_BITS << _PLACE_BITS | np.arange(len(runs), dtype=np.uint64))
        places, runs = both & np.uint64((1 << int(_PLACE_BITS)) - 1), both >> _PLACE_BITS
    else:
        places = np.argsort(runs, kind="stable").astype(np.uint64)
        runs = runs[places] >> _PLACE_BITS
    at = np.arange(len(runs))
    begins = np.concatenate([[True], runs[1:] != runs[:-1]])
    number = at - np.maximum.accumulate(np.where(begins, at, 0))
    return mixed(runs + number.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)), places


def _least_two(members: np.ndarray) -> np.ndarray:
    """Under each order, the columns of the least and the second least of all members; a single member is both."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    room = np.empty((HASHES, min(CHUNK, len(short))), np.uint32)
    rows, most = np.arange(HASHES), np.iinfo(np.uint32).max
    columns, ranks = [], []
    for start in range(0, len(short), CHUNK):
        part = short[start : start + CHUNK]
        ranked = np.multiply(part, _FACTORS[:, None], out=room[:, : len(part)])
        ranked += _OFFSETS[:, None]
        for _ in range(2):
            least = ranked.argmin(1)
            columns.append(least + start)
            ranks.append(ranked[rows, least])
            ranked[rows, least] = most
    if len(columns) == 2:
        return np.array(columns)
    best = np.argsort(ranks, 0, kind="stable")[:2]
    return np.take_along_axis(np.array(columns), best, 0)


def signature(text: str) -> np.ndarray:
    """HASHES numbers below 2**16; an empty text has all zeros, others have none."""
    if not text:
        return np.zeros(HASHES, np.uint16)
    found, places = _numbered(_runs(text))
    # In text order, so that of two columns the left one comes first.
    members = np.empty_like(found)
    members[places.astype(np.int64)] = found
    one, two = _least_two(members)
    pairs = mixed(members[np.minimum(one, two)] * np.uint64(3) + members[np.maximum(one, two)])
    return np.maximum(pairs >> np.uint64(48), 1).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


_FOUND = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_COLUMNS = [x.split()[0] for x in _FOUND.split(", ")]


def _compared(texts: list[str], following: list[str], signatures: list[np.ndarray], next_signatures: list[np.ndarray]) -> list[pa.Array]:
    changed = [edited(a, b) for a, b in zip(texts, following)]
    of_changed = list(map(signature, changed))
    return [
        pa.array(map(len, texts), pa.int64()),
        pa.array([sha256(x.encode()).hexdigest() for x in changed], pa.string()),
        pa.array([x.astype(">u2").tobytes().hex() for x in signatures], pa.string()),
        pa.array([x.astype(">u2").tobytes().hex() for x in of_changed], pa.string()),
        pa.array(map(likeness, signatures, of_changed), pa.float64()),
        pa.array(map(likeness, signatures, next_signatures), pa.float64()),
    ]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; the first and the last row also keep their text."""
    place, held, signed = 0, None, []
    names = ["doc_id", "place", "last", "text", *_COLUMNS]

    def row(batch: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        empty = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([place]), pa.array([last]), batch.column(1), *empty], names)

    for block in blocks(batches):
        if held is None:
            yield row(block.slice(0, 1), False)
        else:
            block = pa.Table.from_batches([held, block]).combine_chunks().to_batches()[0]
        texts = block.column("text").to_pylist()
        signed += map(signature, texts[len(signed) :])
        n = len(texts) - 1
        if n:
            found = _compared(texts[:-1], texts[1:], signed[:-1], signed[1:])
            fixed = [block.column(0)[:n], pa.array(range(place, place + n), pa.int64()), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.string())]
            yield pa.RecordBatch.from_arrays([*fixed, *found], names)
        place, held, signed = place + n, block.slice(n), signed[-1:]
    if held is not None:
        yield row(held, True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and compare it with an edited text and with the next document.

    The next document is that with the next greater doc_id, and the first one
    after the last; rows without an id come first, and rows sharing an id
    follow each other.  A null text counts as empty.  A single document is its
    own next one, and an empty table gives no rows.

    Documents are sorted over all tasks once.  Only the first and the last
    document of each task's share meet in a second, small step.
    """
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"doc_id long, place long, last boolean, text string, {_FOUND}"
    found = keep_written(ordered.mapInArrow(_in_order, schema), "fingerprints")
    # As many rows as there were tasks, twice: the ends of each task's share, in order.
    ends = found.where("last is not null").select("doc_id", "place", "last", "text")
    line = Window.orderBy(F.col("doc_id").asc_nulls_first(), "place", "last")
    first = F.first("text").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pairs = ends.withColumn("following", F.coalesce(F.lead("text").over(line), first)).where("last")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = (batch.column(c).to_pylist() for c in ("text", "following"))
            columns = _compared(texts, following, list(map(signature, texts)), list(map(signature, following)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *_COLUMNS])

    closing = pairs.select("doc_id", "text", "following").mapInArrow(compare, f"doc_id long, {_FOUND}")
    return found.where("last is null").select("doc_id", *_COLUMNS).union(closing)
