"""Score texts with a probabilistic suffix tree over words.

The tree's nodes are contexts of up to ``depth`` preceding words. A context is
kept if what follows it diverges enough from what follows its next shorter
kept context; a word is predicted by the longest kept context before it. The
root is the smoothed distribution of single words.

Every word sequence that occurs often enough can enter the tree, so it grows
with the corpus. It is a stored Spark table, and each shard of documents is
joined with the entries that its own sequences name. Only a bit filter of fixed
size is sent to all tasks: it spares most rare sequences the shuffle. In a
corpus that fills the filter more rows are shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.words import NOT_SPACE, Powers, Words, slices
from tryline.session import stage

#: Words of the longest contexts.
DEPTH = 3
#: Least occurrences of a context and of a context with its next word.
MIN_COUNT = 10
#: Taken from each explicit count for the words not seen after a context.
DISCOUNT = 0.5
#: Text bytes that one shard of documents holds about.
SHARD_BYTES = 16 << 20
#: A filter has 2 ** FILTER_BITS bits (16 MB).
FILTER_BITS = 27

#: The code of the end of a text, which also stands before its first word.
END = np.uint64(0x454E44)
#: A sequence's code is that of the sequence without its last word, rotated by
#: TURN bits, with the last word's code added bit by bit.
TURN = 21


class Tokens:
    """Word codes of some texts, each with END before and after its words."""

    def __init__(self, texts: pa.Array, powers: Powers) -> None:
        words = Words(texts, NOT_SPACE, powers)
        self.borders = words.rows + 2 * np.arange(len(texts) + 1)
        self.codes = np.full(self.borders[-1], END, np.uint64)
        row = np.repeat(np.arange(len(texts)), words.counts)
        self.codes[np.arange(len(words.codes)) + 2 * row + 1] = words.codes
        #: Tokens of the same text before each place.
        self.before = np.arange(len(self.codes)) - np.repeat(self.borders[:-1], np.diff(self.borders))
        #: Whether a place is a token of its text, not the END before it.
        self.counted = self.before > 0

    def sequences(self, longest: int) -> list[np.ndarray]:
        """Codes of the sequences of 1 to ``longest`` tokens that end at each
        place; those with more than ``before`` + 1 tokens mean nothing."""
        found = [self.codes]
        for _ in range(longest - 1):
            shorter = np.concatenate((found[-1][:1], found[-1][:-1]))
            found.append((shorter << np.uint64(TURN) | shorter >> np.uint64(64 - TURN)) ^ self.codes)
        return found


def _code(context: Column, word: Column) -> Column:
    """The code of a context with its next word, as in ``Tokens.sequences``."""
    return F.shiftleft(context, TURN).bitwiseOR(F.shiftrightunsigned(context, 64 - TURN)).bitwiseXOR(word)


def _filter(table: DataFrame) -> np.ndarray:
    """A bit for the low end of each ``code`` of a table. What reaches the
    driver has a fixed size."""
    block = F.shiftright(F.col("code").bitwiseAND((1 << FILTER_BITS) - 1), 6).cast("int")
    bit = F.expr("shiftleft(1L, cast(code & 63 as int))")
    rows = table.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether codes can be in the table that a filter was made of."""
    low = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class SuffixTree:
    """What ``fit`` learnt.

    ``table`` has a row for each word and for each longer sequence that the tree
    uses: its ``code``, the ``count`` of a word, ``log_p``, the natural log
    probability of its last word after the others (null: their context isn't
    kept), and ``rest``, the log weight of the next shorter context where the
    sequence is a kept context itself.
    """

    table: DataFrame
    tokens: int
    distinct: int
    depth: int

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Natural log probability of words by their counts alone."""
        return np.log((2 * counts + 1) * (0.5 / (self.tokens + 0.5 * (self.distinct + 1))))


def _followed(docs: DataFrame, text: str, length: int, frequent: np.ndarray) -> DataFrame:
    """Occurrences of each ``word`` after each ``context`` of ``length`` words
    where the context and the sequence without its first word may be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, text):
                tokens = Tokens(part.column(text), powers)
                *_, short, full = tokens.sequences(length + 1)
                passes = _passes(shared.value, short)
                at = np.flatnonzero((tokens.before[1:] >= length) & passes[1:] & passes[:-1]) + 1
                _, first, counts = np.unique(full[at], return_index=True, return_counts=True)
                at = at[first]
                columns = [short[at - 1].view(np.int64), tokens.codes[at].view(np.int64), counts.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["context", "word", "count"])

    found = docs.select(text).mapInArrow(run, "context bigint, word bigint, count bigint")
    return found.groupBy("context", "word").agg(F.sum("count").alias("count"))


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, text):
                tokens = Tokens(part.column(text), powers)
                codes, counts = np.unique(tokens.codes[tokens.counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "count"])

    return docs.select(text).mapInArrow(run, "code bigint, count bigint").groupBy("code").agg(F.sum("count").alias("count"))


def _tested(entries: DataFrame, tokens: int) -> DataFrame:
    """The contexts whose next words diverge enough from what the next shorter
    kept context makes of them, with ``total`` and ``rest``."""
    sums = entries.groupBy("context").agg(
        F.first("total").alias("total"),
        F.count("*").alias("number"),
        F.sum("count").alias("seen"),
        F.sum(F.exp("expected")).alias("mass"),
        F.sum(F.col("count") * (F.log(F.col("count") / F.col("total")) - F.col("expected"))).alias("gain"),
    )
    left = F.greatest(F.col("total") - F.col("seen"), F.lit(0))
    others = F.greatest(1 - F.col("mass"), F.lit(1e-9))
    gain = F.col("gain") + F.when(left > 0, left * F.log(left / F.col("total") / others)).otherwise(0)
    # Two parts of a code: the model's entries cost what they must save.
    kept = sums.where(gain > 0.5 * float(np.log(max(tokens, 2))) * (F.col("number") + 1))
    return kept.select("context", F.log((left + DISCOUNT * F.col("number")) / F.col("total") / others).alias("rest"))


def fit(docs: DataFrame, text: str = "text", depth: int = DEPTH, min_count: int = MIN_COUNT) -> SuffixTree:
    """Learn from all texts. A null text is an empty one; without texts every
    word has the probability of an unknown one."""
    words = stage(_word_counts(docs, text), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    root = F.log((2 * F.col("count") + 1) * (0.5 / (tokens + 0.5 * (distinct + 1))))
    # ``short`` is the code without the first word, ``best`` the log probability
    # of the last word after the longest kept context among the others.
    level = words.where(F.col("count") >= min_count).select("code", "count", F.lit(0).cast("long").alias("short"), root.alias("best"))
    parts, rests = [words.select("code", "count", F.lit(None).cast("double").alias("log_p"))], []
    for length in range(1, depth + 1):
        pairs = _followed(docs, text, length, _filter(level)).where(F.col("count") >= min_count)
        context = level.select(F.col("code").alias("context"), F.col("count").alias("total"), F.col("short").alias("context_short"))
        expected = level.select(F.col("code").alias("short"), F.col("best").alias("expected"))
        entries = pairs.join(context, "context").withColumn("short", _code(F.col("context_short"), F.col("word"))).join(expected, "short")
        entries = stage(entries.select("context", _code(F.col("context"), F.col("word")).alias("code"), "short", "count", "total", "expected"), "sequences")
        kept = stage(_tested(entries, tokens), "contexts")
        own = F.when(F.col("rest").isNotNull(), F.log((F.col("count") - DISCOUNT) / F.col("total")))
        level = entries.join(kept, "context", "left").select("code", "count", "short", F.coalesce(own, "expected").alias("best"), own.alias("log_p"))
        parts.append(level.where("log_p is not null").select("code", F.lit(None).cast("long").alias("count"), "log_p"))
        rests.append(kept.select(F.col("context").alias("code"), "rest"))
    table = reduce(DataFrame.unionByName, parts)
    if rests:
        table = table.join(reduce(DataFrame.unionByName, rests), "code", "full")
    else:
        table = table.withColumn("rest", F.lit(None).cast("double"))
    table = table.select("code", "count", F.col("log_p").cast("float"), F.col("rest").cast("float"))
    return SuffixTree(stage(table, "suffix_tree"), tokens, distinct, depth)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, -1 for those missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _log_probabilities(tokens: Tokens, root: np.ndarray, codes: np.ndarray, log_p: np.ndarray, rest: np.ndarray, depth: int) -> np.ndarray:
    """Natural log probability of each place, whose word alone has ``root``.
    Missing values of ``log_p`` and ``rest`` are NaN; both end with one."""
    found = [np.where(tokens.before >= k, _find(codes, s), -1) for k, s in enumerate(tokens.sequences(depth + 1))]
    result, weight, open_ = root.copy(), np.zeros(len(root)), np.ones(len(root), bool)
    for k in range(depth, 0, -1):  # the longest context first
        shorter = rest[np.concatenate(([-1], found[k - 1][:-1]))]
        use = open_ & (tokens.before >= k) & ~np.isnan(shorter)
        own = log_p[found[k]]
        hit = use & ~np.isnan(own)
        result[hit] = weight[hit] + own[hit]
        open_ &= ~hit
        weight[use & ~hit] += shorter[use & ~hit]
    result[open_] += weight[open_]
    return result


def score(docs: DataFrame, tree: SuffixTree, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability by single words) and ``score``
    (by the tree); columns of these names are replaced. A null or empty text
    has one token, its end. One row per input row."""
    new = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    docs = docs.drop(*new)
    columns = docs.columns
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    # Equal texts are dealt apart by the other columns.
    dealt = docs.withColumn("score_shard", F.pmod(F.xxhash64(*docs.columns), F.lit(shards)))
    # Words are always looked up; longer sequences only if the tree may use them.
    shared = docs.sparkSession.sparkContext.broadcast(_filter(tree.table.where("count is null")))
    depth, root = tree.depth, SuffixTree(None, tree.tokens, tree.distinct, tree.depth).root

    def parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in table.to_batches():
            yield from slices(batch, text)

    def named(table: pa.Table) -> pa.Table:
        powers, codes = Powers(), []
        for part in parts(table):
            tokens = Tokens(part.column(text), powers)
            for k, sequences in enumerate(tokens.sequences(depth + 1)):
                codes.append(sequences[(tokens.before >= k) & _passes(shared.value, sequences)] if k else sequences)
        codes = np.unique(np.concatenate(codes))
        return pa.table({"score_shard": pa.array(np.full(len(codes), table["score_shard"][0].as_py())), "code": codes.view(np.int64)})

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        codes = right["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        codes, number = codes[order], np.append(right["count"].fill_null(0).to_numpy()[order], 0)
        log_p, rest = (np.append(right[c].cast("double").fill_null(np.nan).to_numpy()[order], np.nan) for c in ("log_p", "rest"))
        powers, out = Powers(), []
        for part in parts(left):
            tokens = Tokens(part.column(text), powers)
            seen = number[_find(codes, tokens.codes)]
            base = root(seen)
            logs = np.vstack((tokens.counted, tokens.counted & (seen > 0), base, _log_probabilities(tokens, base, codes, log_p, rest, depth)))
            sums = np.add.reduceat(np.where(tokens.counted, logs, 0), tokens.borders[:-1], axis=1)
            values = [sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2] / np.log(10), sums[3] / np.log(10)]
            out.append(pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *map(pa.array, values)], [*columns, *new]))
        return pa.Table.from_batches(out)

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), *(f"{k} {v}" for k, v in new.items())])
    found = dealt.groupBy("score_shard").applyInArrow(named, "score_shard bigint, code bigint").join(tree.table, "code")
    return dealt.groupBy("score_shard").cogroup(found.groupBy("score_shard")).applyInArrow(scored, fields)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold; ids are dealt by their CRC-32."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold
