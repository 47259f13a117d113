"""Pack tokenized documents into training sequences of a fixed length.

Documents of one length are interchangeable, so the packing problem is solved
on the counts of the lengths, of which there are no more than a sequence has
tokens. The plan says how many sequences take which lengths; Spark then numbers
the documents of each length and looks their places up.

The plan first fixes small sets by dominance (after Martello and Toth): if one
filling of a sequence is at least as good as every other one that holds the
same largest document, it is taken for good. The rest is packed best-fit, the
longest first.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.numbering import numbered
from tryline.llm.words import NOT_SPACE, Powers, Words, slices
from tryline.session import stage

#: Words whose tokens a task remembers, about 30 bytes each; beyond that it
#: forgets those it has met once.
REMEMBERED_WORDS = 1_500_000
#: Words in one call of the tokenizer, whose results take far more memory than their ids.
ENCODED_AT_ONCE = 4096

#: A filling: (length, times) pairs in their order within the sequence.
Filling = tuple[tuple[int, int], ...]


class WordTokens:
    """Token ids of texts; each distinct word is encoded once and remembered.

    What is known of the words lies in arrays sorted by the words' codes:
    where a word's ids start in ``ids``, their number, and how often it was met.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # No word holds a line break, so it can stand between words.
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.border = self.tokenizer.token_to_id("\n")
        self.codes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.met = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, "<u4"), 0
        self.powers = Powers()

    def _encoded(self, data: bytes, starts: list[int], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, and how many each has."""
        text = b"\n".join([data[a:b] for a, b in zip(starts, ends)]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        borders = np.concatenate(([-1], np.flatnonzero(ids == self.border), [len(ids)]))
        return ids[ids != self.border], np.diff(borders) - 1

    def _learn(self, codes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember new words, given by ascending codes."""
        parts = [self._encoded(data, starts[k : k + ENCODED_AT_ONCE].tolist(), ends[k : k + ENCODED_AT_ONCE].tolist()) for k in range(0, len(codes), ENCODED_AT_ONCE)]
        ids, sizes = (np.concatenate(own) for own in zip(*parts))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.zeros(max(len(ids), self.used // 2), "<u4")))
        self.ids[self.used : self.used + len(ids)] = ids
        first = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        at = np.searchsorted(self.codes, codes)
        for name, own in (("codes", codes), ("starts", first), ("sizes", sizes), ("met", np.zeros(len(codes)))):
            setattr(self, name, np.insert(getattr(self, name), at, own))

    def _forget(self) -> None:
        kept = self.met > 1
        if kept.sum() > REMEMBERED_WORDS // 2:  # even these are too many
            kept = self.met > np.median(self.met[kept])
        self.codes, self.starts, self.sizes, self.met = (x[kept] for x in (self.codes, self.starts, self.sizes, self.met // 2))
        self.ids, self.starts = _runs(self.ids, self.starts, self.sizes), np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.used = len(self.ids)

    def of(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and their borders."""
        words = Words(texts, NOT_SPACE, self.powers, fold=False)
        codes, first, which = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != codes[inside]
        if new.any():
            self._learn(codes[new], words.data.tobytes(), words.starts[first[new]], words.ends[first[new]])
            at = np.searchsorted(self.codes, codes)
        self.met[at] += 1
        starts, sizes = self.starts[at][which], self.sizes[at][which].astype(np.int64)
        # Each text's end token takes one place after its words.
        row = np.repeat(np.arange(len(texts)), words.counts)
        places = np.cumsum(sizes) - sizes + row
        borders = np.concatenate(([0], np.cumsum(sizes)))[words.rows] + np.arange(len(texts) + 1)
        out = np.full(borders[-1], end, "<u4")
        out[np.repeat(places, sizes) + _steps(sizes)] = _runs(self.ids, starts, sizes)
        return out, borders


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given sizes."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    return values[np.repeat(starts, sizes) + _steps(sizes)]


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """Kept between the tasks of a Python worker: most words are known by then."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, text: str = "text", doc_id: str = "doc_id", end: int = 0) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that never joins text
    across white space. Each document ends with the token ``end``; a null or
    empty text has that token only. One row per piece: the id, ``piece`` from
    0, ``start`` (the document's tokens before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and ``ids``.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokens = _word_tokens(content.value)
        for batch in batches:
            for part in slices(batch, text):
                ids, borders = tokens.of(part.column(text), end)
                pieces = -(-np.diff(borders) // capacity)
                row = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = borders[row] + piece * capacity
                last = np.minimum(first + capacity, borders[row + 1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), last.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.view(np.int32)))
                numbers = [pa.array(x, pa.int64()) for x in (piece * capacity, last - first, sums)]
                yield pa.RecordBatch.from_arrays([part.column(doc_id).take(pa.array(row)), pa.array(piece, pa.int32()), *numbers, lists], names)

    names = [doc_id, "piece", "start", "length", "ids_crc32", "ids"]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    return docs.select(doc_id, text).mapInArrow(cut, schema)


def _dominant(length: int, lengths: list[int], room: int) -> tuple[int, ...] | None:
    """What to put beside ``length`` for good, given the other documents'
    sorted ``lengths`` (each as often as it occurs, three times at most), or
    None if no filling of up to two documents is sure to be best."""
    fitting = bisect_right(lengths, room)
    if not fitting:
        return ()
    best = lengths[fitting - 1]
    if best == room or fitting < 2 or lengths[0] + lengths[1] > room:
        return (best,)
    if sum(lengths[:3]) <= room and fitting > 2:
        return None  # three documents fit; their fillings are not compared
    low, high, pair = 0, fitting - 1, (0, 0)
    while low < high:  # the fullest pair
        if lengths[low] + lengths[high] <= room:
            pair = max(pair, (lengths[low], lengths[high]), key=sum)
            low += 1
        else:
            high -= 1
    return (best,) if best >= sum(pair) else None


def dominance(counts: Counter, capacity: int) -> list[tuple[Filling, int]]:
    """Take dominant fillings out of ``counts`` and return them with their times."""
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            counts[length] -= 1  # the one that is placed
            others = [x for x in sorted(counts) for _ in range(min(3, counts[x]))]
            counts[length] += 1
            beside = _dominant(length, others, capacity - length)
            if beside is None:
                break
            need = Counter((length, *beside))
            times = min(counts[x] // n for x, n in need.items())
            fixed.append((tuple(need.items()), times))
            for x, n in need.items():
                counts[x] -= times * n
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over equal lengths and equally filled sequences at once."""
    open_: defaultdict[int, list[tuple[Filling, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, filling: Filling, times: int) -> None:
        if times:
            if not open_[room]:
                rooms.insert(bisect_left(rooms, room), room)
            open_[room].append((filling, times))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, filling, times = capacity, (), left
            each = min(room // length, left)
            taken = min(times, left // each)
            put(room - each * length, (*filling, (length, each)), taken)
            if filling:
                put(room, filling, times - taken)
            left -= taken * each
    return [x for own in open_.values() for x in own]


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, by length and number among those of that length.

    Rows of (length, first number, times within a sequence, first sequence,
    offset), sorted: document ``n`` of a length takes the last row of its
    length with a first number up to ``n``.
    """
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left = Counter(counts)
    used, sequence, rows = Counter(), 0, []
    for filling, times in [*dominance(left, capacity), *best_fit(left, capacity)]:
        offset = 0
        for length, each in filling:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(items: DataFrame, order: list[str], capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that no sequence holds more than
    ``capacity`` tokens and each is filled from 0 without gaps.

    ``order`` names columns that tell the items apart; repeated rows are packed
    each on their own. Lengths outside 1 to ``capacity`` are an error. ``items``
    is read several times and should be a stored table.
    """
    counts = {row[0]: row[1] for row in items.groupBy(length).count().collect()}  # at most ``capacity`` rows
    plan = items.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))
    ranked = numbered(items.drop("sequence_id", "offset"), length, order, "packing_number")
    kept = [c for c in ranked.columns if c != "packing_number"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            own, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, "packing_number"))
            _, first, each, sequence, offset = rows[np.searchsorted(keys, own << 44 | number, side="right") - 1].T
            new = [sequence + (number - first) // each, offset + (number - first) % each * own]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, new)], [*kept, "sequence_id", "offset"])

    zero = F.lit(0).cast("long")
    return ranked.mapInArrow(place, ranked.select(*kept, zero.alias("sequence_id"), zero.alias("offset")).schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, text: str = "text", doc_id: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """Tokenize documents and pack their pieces; the columns are those of
    ``token_pieces`` (``ids`` only with ``keep_ids``) and ``pack``."""
    pieces = token_pieces(docs, tokenizer, capacity, text, doc_id)
    pieces = stage(pieces if keep_ids else pieces.drop("ids"), "pieces")
    return pack(pieces, [doc_id, "piece", "ids_crc32"], capacity)
