"""Find and cut benchmark passages in training documents.

Benchmark items are cut into windows of ten words. Each slice of a document
partition is a training shard with an FM-index of its own; all windows are
searched in it at once and the words that occurrences cover are merged into
spans. Only runs of words that benchmark items contain can hold a window, so
only those runs are indexed.

The benchmark is a query set: it travels to the executors in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.phrase_index import FmIndex
from tryline.llm.words import LETTERS, Powers, Words, slices
from tryline.session import stage

WINDOW_WORDS = 10
#: Characters of benchmark text that one pass searches for.
BLOCK_CHARS = 16 << 20

#: The columns that a search adds.
LEAKS = {"n_words": "bigint", "leak_spans": "array<struct<word:int,words:int,byte:int,bytes:int>>", "leak_items": "array<string>"}


class Phrases:
    """The distinct windows of some benchmark items.

    ``words`` holds the items' word codes in order, ``symbols`` a row of word
    numbers for each window, and ``owners`` the (window, item) pairs.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        found = Words(pa.array(texts, pa.string()), LETTERS, Powers())
        self.ids = np.array(ids, object)
        self.words, number = np.unique(found.codes, return_inverse=True)
        rows, items = [], []
        for item, (start, end) in enumerate(zip(found.rows[:-1], found.rows[1:])):
            own = number[start:end] + 2  # 0 and 1 mark the end of a shard and of a run
            for at in range(max(0, end - start - window) + 1 if end > start else 0):
                part = own[at : at + window]
                rows.append(np.pad(part, (window - len(part), 0)))
                items.append(item)
        windows = np.array(rows, np.int64).reshape(-1, window)
        self.symbols, which = np.unique(windows, axis=0, return_inverse=True)
        self.lengths = (self.symbols > 0).sum(axis=1)
        self.owners = np.unique(np.column_stack((which.ravel(), np.array(items, np.int64))), axis=0)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Word numbers of codes; 0 for words that no item has."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at + 2, 0)


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Index one shard and search it: phrase numbers and first words."""
    none = np.zeros(0, np.int64)
    if not len(phrases.symbols):
        return none, none
    numbers = phrases.numbers(words.codes)
    # Runs of known words within one text that are long enough for a window.
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    known = np.flatnonzero(numbers)
    if not len(known):
        return none, none
    breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(row[known]) != 0)) + 1
    run = np.diff(np.concatenate(([0], breaks, [len(known)])))
    number = np.repeat(np.arange(len(run)), run)
    long = np.repeat(run >= phrases.lengths.min(), run)
    known, number = known[long], number[long]
    if not len(known):
        return none, none
    # A separator goes before each run but the first.
    place = np.arange(len(known)) + np.concatenate(([0], np.cumsum(np.diff(number) != 0)))
    shard = np.ones(place[-1] + 1, np.int64)
    shard[place] = numbers[known]
    origin = np.zeros(len(shard), np.int64)
    origin[place] = known
    which, at = FmIndex(shard, len(phrases.words) + 2).search(phrases.symbols, phrases.lengths)
    return which, origin[at]


def marked(batch: pa.RecordBatch, text: str, phrases: Phrases, powers: Powers) -> pa.RecordBatch:
    """Add what this block of phrases finds to the batch's leak columns."""
    words = Words(batch.column(text), LETTERS, powers)
    which, first = occurrences(words, phrases)
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + phrases.lengths[which], -1)
    items: list[set] = [set() for _ in range(batch.num_rows)]
    own_rows = np.searchsorted(words.rows, first, side="right") - 1
    if "leak_spans" in batch.schema.names:
        for k, (spans, seen) in enumerate(zip(batch.column("leak_spans").to_pylist(), batch.column("leak_items").to_pylist())):
            items[k].update(seen)
            for span in spans:
                change[words.rows[k] + span["word"]] += 1
                change[words.rows[k] + span["word"] + span["words"]] -= 1
    hit = np.cumsum(change)[:-1] > 0
    # Spans end with their text, also where the next text starts with a hit.
    edge = np.zeros(len(hit) + 1, bool)
    edge[words.rows] = True
    before = np.concatenate(([False], hit[:-1]))
    starts = np.flatnonzero(hit & (~before | edge[:-1]))
    after = np.concatenate((hit[1:], [False]))
    ends = np.flatnonzero(hit & (~after | edge[1:])) + 1
    for row, window in np.unique(np.column_stack((own_rows, which)), axis=0):
        low, high = np.searchsorted(phrases.owners[:, 0], (window, window + 1))
        items[row].update(x for x in phrases.ids[phrases.owners[low:high, 1]] if x is not None)
    span_rows = np.searchsorted(words.rows, starts, side="right") - 1
    offset = words.borders[span_rows]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(x, pa.int32())
            for x in (starts - words.rows[span_rows], ends - starts, words.starts[starts] - offset, words.ends[ends - 1] - words.starts[starts])
        ],
        ["word", "words", "byte", "bytes"],
    )
    lists = np.searchsorted(span_rows, np.arange(batch.num_rows + 1))
    own = {
        "n_words": pa.array(words.counts, pa.int64()),
        "leak_spans": pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans),
        "leak_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
    }
    rest = [c for c in batch.schema.names if c not in own]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *own.values()], [*rest, *own])


def _cut(batch: pa.RecordBatch, text: str) -> pa.RecordBatch:
    """The batch without the words of its spans and without the leak columns."""
    texts = batch.column(text).to_pylist()
    for row, spans in enumerate(batch.column("leak_spans").to_pylist()):
        if spans:
            raw = texts[row].encode()
            ends = [0, *(s["byte"] + s["bytes"] for s in spans)]
            starts = [*(s["byte"] for s in spans), len(raw)]
            texts[row] = b"".join(raw[a:b] for a, b in zip(ends, starts)).decode()
    names = [c for c in batch.schema.names if c not in LEAKS]
    return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text else batch.column(c) for c in names], names)


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """The benchmark, block by block; the driver holds one block at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _searched(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int, cut: bool) -> DataFrame:
    """One pass over the documents for each block of items; the last can cut."""
    context = docs.sparkSession.sparkContext
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    blocks = _blocks(items, item_id, item_text)
    block, first = next(blocks), True
    while block:
        following = next(blocks, None)
        docs = docs if first else stage(docs, "leaks")
        phrases, last = context.broadcast(Phrases(*block, window)), cut and not following

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, last=last) -> Iterator[pa.RecordBatch]:
            powers = Powers()
            for batch in batches:
                for part in slices(batch, text):
                    found = marked(part, text, phrases.value, powers)
                    yield _cut(found, text) if last else found

        docs = docs.mapInArrow(search, ", ".join(rest if last else [*rest, *(f"{k} {v}" for k, v in LEAKS.items())]))
        block, first = following, False
    return docs


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Documents with the benchmark passages that they hold.

    Adds ``n_words``, ``leak_spans`` (merged runs of hit words: first word,
    words, first byte, bytes) and ``leak_items`` (sorted ids, as text, of items
    with an occurring window); columns of these names in ``docs`` are replaced.
    A null or empty text has no words and no spans. An item without words has
    no windows; one without an id marks words but is not listed. Equal items
    and repeated documents each count on their own. Without items or documents
    the columns are empty.
    """
    return _searched(docs.drop(*LEAKS), items, text, item_id, item_text, window, cut=False)


def cut_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the benchmark passages that ``find_leaks`` finds.

    All rows and columns stay (but for columns with the names that it adds).
    Texts without passages, null ones too, stay as they are.
    """
    return _searched(docs.drop(*LEAKS), items, text, item_id, item_text, window, cut=True)
