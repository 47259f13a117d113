"""Audit how the sources of a language differ in the terms they use.

Which terms are in enough documents is found by refining prefixes: first the
terms' leading bytes are counted by document, then longer prefixes, each time
only of terms whose shorter prefix was in enough documents. What is left is
counted whole. Rare terms, most of any vocabulary, so never reach a shuffle.

Surviving prefixes are passed on as a bitmap of fixed size, which may let
others through as well; the exact count of whole terms drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.spans import Tally, bytes_outside, key_filter, may_hold, strings
from tryline.llm.words import Powers, Words, slices
from tryline.session import stage

#: Bytes of the prefixes that are counted before whole terms.
PREFIX_BYTES = (3, 6)
#: Parts of a whole that shares are counted in.
SCALE = 1_000_000_000
#: Cells of the tables of terms and sources that are compared at once.
CELLS = 1 << 20

LETTERS = bytes_outside([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


class _Terms:
    """The terms of a slice of documents whose prefixes may all be frequent."""

    def __init__(self, part: pa.RecordBatch, powers: Powers, filters: list[np.ndarray]) -> None:
        self.words = Words(part.column("text"), LETTERS, powers)
        self.row = np.repeat(np.arange(part.num_rows), self.words.counts)
        self.lang = part.column("lang_key").to_numpy().view(np.uint64)
        self.at = np.arange(len(self.row))
        for size, bits in zip(PREFIX_BYTES, filters):
            self.at = self.at[may_hold(bits, self.prefixes(size))]

    def prefixes(self, size: int) -> np.ndarray:
        """A key for the language and the first bytes of each term left."""
        data, starts, ends = self.words.data, self.words.starts[self.at], self.words.ends[self.at]
        key = np.zeros(len(starts), np.uint64)
        for k in range(size):
            place = np.minimum(starts + k, len(data) - 1)
            key = key << np.uint64(8) | np.where(starts + k < ends, _LOWER[data[place]], np.uint64(0))
        key = (key ^ self.lang[self.row[self.at]]) * _MIX
        return key ^ key >> np.uint64(29)


def _once(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the first of each pair of key and row, by key, then row."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return order[new]


def _frequent_prefixes(docs: DataFrame, size: int, filters: list[np.ndarray], least: int) -> np.ndarray:
    """A filter of the prefixes of one size that ``least`` documents hold."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, tally = Powers(), Tally()
        for batch in batches:
            for part in slices(batch, "text"):
                terms = _Terms(part, powers, shared.value)
                keys = terms.prefixes(size)
                tally.add(keys[_once(keys, terms.row[terms.at])])
                if tally.full():
                    yield pa.RecordBatch.from_arrays(list(tally.take()), ["key", "documents"])
        yield pa.RecordBatch.from_arrays(list(tally.take()), ["key", "documents"])

    counts = docs.mapInArrow(run, "key bigint, documents bigint").groupBy("key").agg(F.sum("documents").alias("documents"))
    return key_filter(counts.where(F.col("documents") >= least).select("key"))


def frequent_terms(docs: DataFrame, least: int = 10) -> DataFrame:
    """Occurrences of each term that ``least`` documents of its language hold:
    a stored table of ``lang``, ``source``, ``term`` and ``count``. ``docs`` has
    ``text``, ``lang`` and ``source`` without nulls."""
    docs = docs.select("text", "lang", "source", F.xxhash64("lang").alias("lang_key"), F.xxhash64("lang", "source").alias("group_key"))
    filters: list[np.ndarray] = []
    for size in PREFIX_BYTES:
        filters.append(_frequent_prefixes(docs, size, filters, least))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                terms = _Terms(part, powers, shared.value)
                row, words = terms.row[terms.at], terms.words
                group = part.column("group_key").to_numpy().view(np.uint64)[row]
                keys = (words.codes[terms.at] ^ group) * _MIX
                own, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                documents = np.bincount(which[_once(keys, row)], minlength=len(own))
                texts = strings(words.data, words.starts, words.ends).take(pa.array(terms.at[first]))
                places = pa.array(row[first])
                columns = [part.column("lang").take(places), part.column("source").take(places), texts, pa.array(counts.astype(np.int64)), pa.array(documents.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    counts = docs.mapInArrow(run, "lang string, source string, term string, count bigint, documents bigint")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    # One row per language and term, with the term's sources.
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("own"))
    return stage(terms.where(F.col("documents") >= least).select("lang", "term", F.inline("own")), "terms")


def _share(count, total, terms):
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exact at any size."""
    return F.expr(f"1 + (CAST({count} AS DECIMAL(20, 0)) + 2) * {SCALE} DIV ({total} + 2 * {terms})")


def _pair_sums(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language the sum of their distances over all
    terms. ``terms``: ``lang`` and ``own``, the shares of the sources that have
    the term; ``groups``: ``lang``, ``source`` and ``none``, the share of a
    term that the source lacks."""
    by_lang: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    # The result has a row for each two groups of a language, so that wherever
    # it can be written the groups themselves are few.
    for lang, own in groups.where("none IS NOT NULL").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "none")))).collect():
        by_lang[lang] = {g["source"]: k for k, g in enumerate(own)}, np.array([g["none"] for g in own], np.int64)
    shared = terms.sparkSession.sparkContext.broadcast(by_lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lists, langs = batch.column("own"), np.array(batch.column("lang").to_pylist(), object)
            sizes = lists.value_lengths().to_numpy()
            flat = lists.flatten()
            sources, shares = flat.field("source").to_pylist(), flat.field("share").to_numpy()
            term = np.repeat(np.arange(batch.num_rows), sizes)
            for lang in set(langs.tolist()):
                number, none = shared.value[lang]
                total = sums.setdefault(lang, np.zeros((len(none), len(none)), np.int64))
                own = np.flatnonzero(langs == lang)
                step = max(1, CELLS // len(none))
                for some in (own[k : k + step] for k in range(0, len(own), step)):
                    table = np.repeat(none[:, None], len(some), axis=1)
                    used = np.flatnonzero((langs[term] == lang) & (term >= some[0]) & (term <= some[-1]))
                    table[[number[sources[k]] for k in used], np.searchsorted(some, term[used])] = shares[used]
                    for k in range(1, len(none)):
                        apart = table[:k] - table[k]
                        total[k, :k] += (apart * apart // (table[:k] + table[k])).sum(axis=1)
        for lang, total in sums.items():
            names = list(shared.value[lang][0])
            left, right = np.tril_indices(len(names), -1)
            columns = [[lang] * len(left), [names[k] for k in left], [names[k] for k in right], total[left, right]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "left", "right", "value"])

    return terms.mapInArrow(run, "lang string, left string, right string, value bigint").groupBy("lang", "left", "right").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Terms are runs of letters (A-Z lower-cased) in at least ``least`` documents
    of the language. Each source has a smoothed share ``p`` of every term, in
    billionths, and two shares are ``(p - q)^2 / (p + q)`` apart, rounded down.
    ``part`` ``pair`` ranks each source's others by the sum over all terms;
    ``part`` ``term`` has the ``top`` terms that a source uses more than its
    language does. Columns: ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``. Null texts, languages and sources count as empty ones; repeated
    rows count each; sources without terms are compared like any other.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = frequent_terms(docs, least)
    sizes = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total"])
    groups = stage(groups.withColumn("none", F.when(F.col("terms") > 0, _share("0", "total", "terms"))), "groups")

    known = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))
    shares = known.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "share")).alias("own"), F.sum("count").alias("lang_count"), F.first("lang_total").alias("lang_total"), F.first("terms").alias("terms")
    )
    shares = stage(shares.select("lang", "term", "own", _share("lang_count", "lang_total", "terms").alias("usual")), "shares")

    sums = _pair_sums(shares.select("lang", "own"), groups)
    pairs = groups.alias("g").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.select("lang", "source", "item", F.greatest("source", "item").alias("left"), F.least("source", "item").alias("right"))
    pairs = pairs.join(sums, ["lang", "left", "right"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    more = shares.select("lang", "term", "usual", F.inline("own")).where("share > usual")
    apart = F.expr("(share - usual) * (share - usual) DIV (share + usual)")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart.alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top))
