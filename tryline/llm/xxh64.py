"""XXH64 of many substrings of one buffer at once.

Most shingles are a few words long, and a library call for each costs more than
the hash. Substrings under 32 bytes are hashed here with array operations, one
group for each length; longer ones go to the library.
"""

from __future__ import annotations

import numpy as np
import xxhash

# The primes of the XXH64 specification.
P1, P2, P3, P4, P5 = map(np.uint64, (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _short(raw: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of the substrings of ``length`` < 32 bytes at ``starts``; ``raw``
    is readable for 8 bytes beyond each start that is used."""
    word = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    h = np.full(len(starts), (seed + int(P5) + length) % 2**64, np.uint64)
    at, left = starts, length
    while left >= 8:
        h = _turn(h ^ (_turn(word[at] * P2, 31) * P1), 27) * P1 + P4
        at, left = at + 8, left - 8
    if left:
        rest = word[at]
        if left >= 4:
            h = _turn(h ^ ((rest & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
            rest, left = rest >> np.uint64(32), left - 4
        for _ in range(left):
            h = _turn(h ^ ((rest & np.uint64(0xFF)) * P5), 11) * P1
            rest = rest >> np.uint64(8)
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def xxh64(buffer: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The XXH64 values of ``buffer[start:end]`` for each pair, as uint64."""
    raw = np.frombuffer(buffer + bytes(16), np.uint8)
    lengths = np.minimum(ends - starts, 32).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    borders = np.searchsorted(lengths[order], np.arange(33))
    out = np.empty(len(starts), np.uint64)
    for length in range(32):
        group = order[borders[length] : borders[length + 1]]
        if len(group):
            out[group] = _short(raw, starts[group], length, seed)
    digest = xxhash.xxh64_intdigest
    for k in order[borders[32] :].tolist():
        out[k] = digest(buffer[starts[k] : ends[k]], seed)
    return out
