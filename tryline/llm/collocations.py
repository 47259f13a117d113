"""Mine collocations: frequent phrases whose parts rarely occur apart.

Frequent phrases are found by partitioning (SON). The corpus is read as a few
shards, and each is mined completely at its share of the minimum count: a
phrase that is frequent overall is frequent in at least one shard. The union
of the shards' phrases, less those that can't reach the minimum even with all
that other shards may have missed, is then counted exactly over the whole
corpus. A phrase's parts are as frequent as the phrase, so longer phrases are
built from pairs that are left.

The union is passed on as a bitmap of fixed size, which may also let other
phrases through; the exact count drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.spans import Tally, bytes_outside, key_filter, may_hold, strings
from tryline.llm.words import Powers, Words, slices
from tryline.session import stage

#: Shards that are mined on their own; more of them would lower the count
#: that a phrase needs in one of them.
SHARDS = 3
#: Words in the longest phrase.
LONGEST = 4
#: A phrase goes if a longer one around it has this share of its occurrences.
COVERED_PERCENT = 80

BREAKS = ~bytes_outside([(0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?")])
IN_WORD = bytes_outside([(0x09, 0x0D), (0x20, 0x20), *((ord(c), ord(c)) for c in ".,;:!?")])

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _short(keys: np.ndarray) -> np.ndarray:
    """The part of phrase keys that shards count by. Phrases that share it are
    counted together until the exact count, which costs work, not phrases."""
    return keys >> np.uint64(32)


def _phrases(part: pa.RecordBatch, text: str, powers: Powers, known: dict[int, np.ndarray]) -> tuple[Words, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """For each length the last words of a slice's phrases and the phrases'
    keys. ``known`` holds a filter for each length that was mined before."""
    words = Words(part.column(text), IN_WORD, powers)
    row = np.repeat(np.arange(part.num_rows), words.counts)
    piece = np.cumsum(BREAKS[words.data])[words.starts]
    follows = np.zeros(len(row), bool)
    follows[1:] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    key = (words.codes ^ part.column("lang_key").to_numpy().view(np.uint64)[row]) * _MIX
    found, usable = {}, np.ones(len(row), bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            before = np.concatenate(([np.uint64(0)], key[:-1]))
            key = (before ^ before >> np.uint64(31)) * _MIX + words.codes
            key ^= key >> np.uint64(29)
            usable = follows & usable & np.concatenate(([False], usable[:-1]))
        ends = np.flatnonzero(usable)
        if length in known:
            ends = ends[may_hold(known[length], _short(key[ends]))]
            usable = np.zeros(len(row), bool)
            usable[ends] = True
        found[length] = ends, key[ends]
    return words, found


def _mined(docs: DataFrame, text: str, lengths: list[int], known: dict[int, np.ndarray], least: int) -> np.ndarray:
    """A filter of the phrases of some lengths that are frequent in a shard."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, powers, tally = np.uint64(TaskContext.get().partitionId() % SHARDS << 32), Powers(), Tally()
        for batch in batches:
            for part in slices(batch, text):
                found = _phrases(part, text, powers, shared.value)[1]
                for length in lengths:
                    tally.add(_short(found[length][1]) | shard)
                if tally.full():
                    yield pa.RecordBatch.from_arrays(list(tally.take()), ["key", "count"])
        yield pa.RecordBatch.from_arrays(list(tally.take()), ["key", "count"])

    local = -(-least // SHARDS)
    counts = docs.mapInArrow(run, "key bigint, count bigint").groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= local)
    union = counts.groupBy((F.col("key") % (1 << 32)).alias("key")).agg(F.sum("count").alias("count"), F.count("*").alias("shards"))
    return key_filter(union.where(F.col("count") + (SHARDS - F.col("shards")) * (local - 1) >= least).select("key"))


def frequent_phrases(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """All words and phrases of up to LONGEST words with ``least`` or more
    occurrences in a language, as a stored table of ``lang`` (null: ``und``),
    ``words`` (their number), ``phrase`` and ``count``. A row with no words
    holds the number of all word occurrences of the language."""
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    docs = docs.withColumn("lang_key", F.xxhash64("lang"))
    pairs = _mined(docs, "text", [1, 2], {}, least)
    longer = _mined(docs, "text", [3, 4], {1: pairs, 2: pairs}, least)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, longer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = shared.value
        known, powers = {1: short, 2: short, 3: long, 4: long}, Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                words, found = _phrases(part, "text", powers, known)
                langs = part.column("lang")
                row = np.repeat(np.arange(part.num_rows), words.counts)
                totals = pa.table([langs, pa.array(words.counts)], ["lang", "count"]).group_by("lang").aggregate([("count", "sum")])
                yield _counted(totals["lang"].combine_chunks(), 0, pa.array([""] * len(totals)), totals["count_sum"].combine_chunks())
                texts = strings(words.data, words.starts, words.ends)
                for length, (ends, keys) in found.items():
                    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                    last = ends[first]
                    parts = [texts.take(pa.array(last - back)) for back in range(length - 1, -1, -1)]
                    yield _counted(langs.take(pa.array(row[last])), length, pc.binary_join_element_wise(*parts, " "), pa.array(counts))

    counts = docs.mapInArrow(run, "lang string, words int, phrase string, count bigint")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return stage(counts.where((F.col("count") >= least) | (F.col("words") == 0)), "phrases")


def _counted(langs: pa.Array, words: int, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    number = pa.array(np.full(len(counts), words, np.int32))
    return pa.RecordBatch.from_arrays([langs, number, phrases.cast(pa.string()), counts.cast(pa.int64())], ["lang", "words", "phrase", "count"])


def _some_words(first, number):
    return F.array_join(F.slice("tokens", first, number), " ")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; phrases
    do not cross a cut. A phrase with ``a`` occurrences, cut into two parts
    with ``l`` and ``r`` occurrences, scores 2000000 * a / (l + r), rounded
    down; its lowest cut counts. Phrases that mostly occur inside a longer one
    are left out. ``n`` counts all words of the language. Null and empty texts
    have no phrases; repeated rows count each; a null language is ``und``.
    """
    counts = frequent_phrases(docs, least, text, lang)
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("tokens"))
    cuts = phrases.select("lang", "phrase", "a", "tokens", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _some_words(F.lit(1), F.col("cut")).alias("head"), _some_words(F.col("cut") + 1, F.lit(LONGEST)).alias("tail"))
    known = counts.where("words > 0")
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(28, 0)) * 2000000 DIV (l + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    parts = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(tokens, i, k), ' '))))")
    inside = phrases.where("words > 2").select("lang", F.col("a").alias("around"), F.explode(parts).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    covered = F.coalesce(F.col("around") * 100 >= F.col("a") * COVERED_PERCENT, F.lit(False))
    free = scored.join(inside, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "lowest.*")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    top = free.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang")
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
