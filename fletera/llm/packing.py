"""Packing documents into sequences of a fixed length with little room left over.

Sequences are filled one after the other by minimum slack: a subset-sum
dynamic programme over bitsets finds the fullest combination of the lengths
still available, which is then removed.  Only the number of pieces of each
length matters for that, so the plan is made from those counts (at most one per
possible length, however large the corpus), and a combination is used as often
as its pieces last.  Every piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.llm.encoding import ENCODED_BYTES, lower_case_encoder
from fletera.llm.ranking import with_position
from fletera.llm.tables import blocks, id_and_text, keep_written

END_ID = 0


@dataclass
class Plan:
    """Where the pieces of each length go.

    Row i says: the pieces of length ``length[i]`` with ranks from ``rank[i]``
    on, ``copies[i]`` of them to a sequence, fill sequences from
    ``sequence[i]`` on, beginning at ``offset[i]``.  Rows are ordered by length
    and rank.
    """

    length: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        wide = np.int64(1) << 40  # lengths and ranks in one ordered number
        row = np.searchsorted(self.length * wide + self.rank, length * wide + rank, side="right") - 1
        nth = rank - self.rank[row]
        return self.sequence[row] + nth // self.copies[row], self.offset[row] + nth % self.copies[row] * length


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths whose sum comes closest to ``room`` without passing it.

    Bit s of a bitset tells whether the lengths so far can sum to s.  Lengths
    are added from the longest, since few long pieces leave the short ones for
    later gaps, and one is enough as soon as the sum is exact.  Copies of a
    length are added in powers of two.
    """
    mask = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, many = min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            steps.append((sums, length, many))
            sums |= sums << length * many & mask
            left, many = left - many, many * 2
        if sums >> room & 1:
            break
    at = sums.bit_length() - 1
    chosen: dict[int, int] = {}
    for before, length, many in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + many
            at -= length * many
    return chosen


def plan(counts: dict[int, int], size: int) -> Plan:
    """Fill sequences of ``size`` until every piece of ``counts`` (pieces by length) has its place.

    Each sequence holds the longest piece left and the fullest combination
    beside it.
    """
    left = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(left, 0)
    rows, sequences = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({k: v for k, v in left.items() if v}, size - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequences, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences)


def pieces(docs: DataFrame, path: str, size: int) -> DataFrame:
    """Tokenize documents, end each with END_ID, and cut those longer than ``size``.

    Returns doc_id, piece, start, length, ids_crc32 and digest (of the
    document's ids).  A null or empty text is the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lower_case_encoder(path)
        end = np.array([END_ID], "<u4").tobytes()
        for block in blocks(batches, limit=ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"))):
                ids += end
                digest = zlib.crc32(ids)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), digest))
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, digest long"
    return id_and_text(docs).mapInArrow(run, schema)


def packed(docs: DataFrame, path: str, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id, and offset (its place in the
    sequence).  Rows repeated or without an id are packed like any others, and
    an empty table gives no rows.
    """
    cut = keep_written(pieces(docs, path, size), "packed-pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    made = plan(counts, size)
    # Any order serves within a length; a hash is spread evenly whatever the ids are.
    spread = F.xxhash64("doc_id", "piece", "digest")
    ranked = with_position(
        cut.withColumn("shuffled", spread),
        F.col("shuffled") / F.lit(2.0**64) + F.lit(0.5),
        ["shuffled", "doc_id", "piece"],
        by=["length"],
        name="rank",
    )
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = made.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:5]), *map(pa.array, at)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*names[:5], "rank").mapInArrow(run, schema)
