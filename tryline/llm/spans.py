"""Small helpers for jobs that count words and phrases of Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 16 MB: it stays that large however many keys it holds.
FILTER_BITS = 1 << 27
#: Bits in one row of Spark's bitmap aggregation.
ROW_BITS = 32768
#: Distinct keys that a tally merges before it passes them on.
TALLY_KEYS = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    result = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        result.append(name)
    return result


def bytes_outside(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Marks all byte values outside the given ranges (ends included)."""
    inside = np.ones(256, bool)
    for first, last in excluded:
        inside[first : last + 1] = False
    return inside


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the first column's 64-bit keys, to be asked by ``may_hold``.

    Keys share bits, so it may also let through others: it saves work, and an
    exact count has to follow.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    rows = keys.select(F.floor(bit / ROW_BITS).alias("row"), (bit % ROW_BITS).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.collect():  # at most 4096 rows of 4 KB
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each of the unsigned ``keys``."""
    bit = keys & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words between ``starts`` and ``ends`` (ascending), A-Z lower-cased."""
    if not len(starts):
        return pa.array([], pa.string())
    offsets = np.column_stack((starts, ends)).ravel().astype(np.int32)  # words and the gaps between them
    both = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data]))
    return both.take(pa.array(np.arange(0, len(offsets), 2)))


class Tally:
    """Counts of 64-bit keys; hands them on before they take much memory."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        own, counts = np.unique(keys, return_counts=True)
        self.keys.append(own)
        self.counts.append(counts)
        self.size += len(own)

    def full(self) -> bool:
        return self.size >= TALLY_KEYS

    def take(self) -> tuple[pa.Array, pa.Array]:
        """The counts so far; the tally starts anew."""
        keys, counts = np.concatenate(self.keys or [np.zeros(0, np.uint64)]), np.concatenate(self.counts or [np.zeros(0, np.int64)])
        self.__init__()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        sums = np.add.reduceat(counts, first) if len(first) else counts
        return pa.array(keys[first].view(np.int64)), pa.array(sums.astype(np.int64))
