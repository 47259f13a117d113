"""Words of Arrow string columns as numpy arrays.

A batch of texts is handled as one run of UTF-8 bytes: word borders and 64-bit
word codes come from whole-array operations, without a Python object per word.
Two different words share a code with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which take some fifty
# times as much memory; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_WEIGHT = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _WEIGHT.copy()
_FOLDED[65:91] = _WEIGHT[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything between white space is a word.
NOT_SPACE = ~_SPACES
#: Letters a-z, digits and every character beyond ASCII make words.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield batch.slice(first, last - first)
        first, done = last, int(sizes[last - 1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array (null: none) and the row borders in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


class Powers:
    """Powers of the code base and of its inverse, kept between slices."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


class Words:
    """The words of a string array: byte ``starts`` and ``ends``, ``codes``,
    and ``rows``, the borders of each row's words in them. Words that differ in
    the case of ASCII letters only share a code unless ``fold`` is false."""

    def __init__(self, texts: pa.Array, inside: np.ndarray, powers: Powers, fold: bool = True) -> None:
        self.data, self.borders = utf8(texts)
        n = len(self.data)
        is_word = np.zeros(n + 2, bool)
        is_word[1:-1] = inside[self.data]
        first = is_word[1:] & ~is_word[:-1]
        last = is_word[:-1] & ~is_word[1:]
        cut = self.borders[(self.borders > 0) & (self.borders < n)]
        cut = cut[is_word[cut] & is_word[cut + 1]]  # two texts that touch
        first[cut] = last[cut] = True
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last)
        up, down = powers.get(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _WEIGHT)[self.data] * up[:n], out=sums[1:])
        codes = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        self.codes = codes ^ (codes >> np.uint64(32))
        self.rows = np.searchsorted(self.starts, self.borders)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)
