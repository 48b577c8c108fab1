"""Words of a block of texts as numbers.

A word is a run of characters other than space and the ASCII controls tab to
carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE = " \t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that sums and products of them don't line up."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of each text in order, as codes into ``distinct``.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten()
        found = pc.not_equal(pc.binary_length(parts), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(found)])
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        self.bounds = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
        coded = parts.filter(pa.array(found)).dictionary_encode()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.distinct = coded.dictionary

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, i: int) -> np.ndarray:
        return self.codes[self.bounds[i] : self.bounds[i + 1]]

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of a value given for each distinct word."""
        return sums(per_distinct[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every block."""
        words = self.distinct.cast(pa.binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; an empty stretch sums to 0."""
    out = np.zeros(len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full])
    return out


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes."""
    rolled = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        rolled = mixed(rolled * _MIX + hashes[i : i + len(rolled)])
    return rolled


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
