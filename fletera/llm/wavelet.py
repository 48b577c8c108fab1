"""Wavelet matrices: a sequence of ids as bit-planes that answer questions without being unpacked."""

from __future__ import annotations

import numpy as np

# Bytes of a plane between two stored counts of its ones.
STRIDE = 64


class WaveletMatrix:
    """``n`` ids below ``2**bits``.

    Plane 0 holds the ids' top bits in order.  For each further plane the ids
    are dealt anew, those with a 0 before those with a 1, so that equal ids end
    up side by side.  ``ones`` counts the ones before every STRIDE bytes of
    each plane: rank is one look-up and at most STRIDE bytes of counting, and
    select is a binary search over these counts.
    """

    def __init__(self, n: int, bits: int, planes: np.ndarray, ones: np.ndarray):
        self.n, self.bits = n, bits
        self.planes = planes.reshape(bits, -1)
        self.ones = ones.reshape(bits, -1)
        self.zeros = [n - int(x) for x in self.ones[:, -1]]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n = len(ids)
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-n // (8 * STRIDE)) * STRIDE
        planes = np.zeros((bits, width), np.uint8)
        ones = np.zeros((bits, width // STRIDE + 1), np.uint32)
        for level in range(bits):
            bit = (ids & ids.dtype.type(1 << bits - 1 - level)).astype(bool)
            packed = np.packbits(bit)
            planes[level, : len(packed)] = packed
            ones[level, 1:] = np.cumsum(np.bitwise_count(planes[level]).reshape(-1, STRIDE).sum(1))
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(n, bits, planes, ones)

    def rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // (8 * STRIDE)
        part = self.planes[level, block * STRIDE : i // 8]
        rest = int(self.planes[level, i // 8]) >> 8 - i % 8 if i % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def select(self, level: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) bit of this kind in a plane; it must exist."""
        counts = self.ones[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * 8 * STRIDE - counts
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        found = np.unpackbits(self.planes[level, block * STRIDE : (block + 1) * STRIDE]) == bit
        return block * 8 * STRIDE + int(np.flatnonzero(found)[nth - int(counts[block])])

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level in range(self.bits):
            bit = int(self.planes[level, i // 8]) >> 7 - i % 8 & 1
            before = self.rank(level, i)
            i = self.zeros[level] + before if bit else i - before
            value = value << 1 | bit
        return value

    def _stretch(self, value: int, low: int, high: int) -> tuple[int, int]:
        for level in range(self.bits):
            a, b = self.rank(level, low), self.rank(level, high)
            if value >> self.bits - 1 - level & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """How often an id occurs from place ``low`` to before ``high``."""
        if value >> self.bits:
            return 0
        a, b = self._stretch(value, low, self.n if high is None else high)
        return b - a

    def places(self, value: int) -> list[int]:
        """Every place of an id, in order."""
        if value >> self.bits:
            return []
        found = []
        for i in range(*self._stretch(value, 0, self.n)):
            for level in reversed(range(self.bits)):
                bit = value >> self.bits - 1 - level & 1
                i = self.select(level, bit, i - self.zeros[level] * bit)
            found.append(i)
        return found

    def all(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit numbers."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            dealt = np.empty_like(ids)
            dealt[~bit] = ids[: self.zeros[level]]
            dealt[bit] = ids[self.zeros[level] :] | ids.dtype.type(1 << self.bits - 1 - level)
            ids = dealt
        return ids.astype("<u4")
