"""Find toxic passages and say how likely a document is toxic.

Words get a log-odds weight: how much more often toxic documents hold them.
The estimate of a word is drawn towards that of its beginning, and that to the
one of a shorter beginning (a Dirichlet prior), so that inflected and compound
words share what is known. A linear-time scan finds all passages of a text with
the highest sums of weights (Ruzzo and Tompa). How high the best passage of a
clean text of the same length gets follows an extreme-value distribution; a
document's score is a logistic function of how unlikely its best passage is
under it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.spans import bytes_outside, strings
from tryline.llm.words import Powers, Words, slices
from tryline.session import stage

#: Labelled documents that a model is learnt from, about.
SAMPLE = 20_000
#: One in this many of them sets the extreme-value distribution, not the weights.
CALIBRATED = 4
#: Characters in the shortest and the longest beginning of a word with an
#: estimate of its own.
SHORTEST, LONGEST = 3, 10
#: Documents that an estimate needs behind it, and standard deviations that it
#: has to differ from that of the shorter beginning.
MIN_DOCUMENTS, DEVIATIONS = 3, 4.0
#: Weight of the prior, in documents.
PRIOR = 1.0
#: Weights nearer to zero than this count as none.
MIN_WEIGHT = 0.5
#: Taken from a passage for each word without weight.
GAP = 0.02
#: A passage is significant if fewer than one in e^SIGNIFICANT clean texts of
#: the length has one like it.
SIGNIFICANT = 4.0
#: Highest significance that the logistic function tells apart.
MOST = 50.0

LETTERS = bytes_outside([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
PASSAGES = "array<struct<first:bigint,words:bigint,weight:double>>"


def beginnings(word: str) -> list[str]:
    """A word's beginnings with an estimate, and the whole word, marked by ``$``."""
    return [*(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)), word + "$"]


def passages(places: list[int], weights: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal passages (first place, last place, weight) of a text with
    weighted words at ascending ``places`` and ``gap`` taken for each other
    word. One pass; every passage ends on the left where the running sum is
    lowest."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link
    total, next_place = 0.0, 0
    for place, weight in zip(places, weights):
        total -= gap * (place - next_place)
        next_place = place + 1
        before, total = total, total + weight
        if weight <= 0:
            continue
        first = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append((first, place, before, total, k))
                break
            first, _, before, _, _ = found[k]
            del found[k:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word weights, and how the best passage of a clean text is distributed:
    its location grows with the logarithm of the number of words."""

    weights: dict[str, float] = field(default_factory=dict)
    location: tuple[float, float] = (0.0, 0.0)
    scale: float = 1.0
    logistic: tuple[float, float] = (0.0, -math.inf)

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}
        #: Which first three bytes a weighted word can have.
        self.starts = np.zeros(1 << 24, bool)
        for key in self.weights:
            lead = key.removesuffix("$").encode()[:3].ljust(3, b"\0")
            self.starts[int.from_bytes(lead)] = True

    def __getstate__(self) -> tuple:
        return self.weights, self.location, self.scale, self.logistic

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def weight(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            own = next((self.weights[b] for b in reversed(beginnings(word)) if b in self.weights), 0.0)
            self.known[word] = own if abs(own) >= MIN_WEIGHT else 0.0
        return self.known[word]

    def found(self, texts: pa.Array, powers: Powers) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
        """The maximal passages of each text, and the texts' numbers of words."""
        words = Words(texts, LETTERS, powers)
        lead = np.zeros(len(words.starts), np.int64)
        for k in range(3):
            place = np.minimum(words.starts + k, max(len(words.data) - 1, 0))
            byte = np.where(words.starts + k < words.ends, words.data[place], 0).astype(np.int64)
            lead = lead << 8 | np.where((byte >= 65) & (byte < 91), byte + 32, byte)
        at = np.flatnonzero(self.starts[lead])
        weight = np.array([self.weight(w) for w in strings(words.data, words.starts[at], words.ends[at]).to_pylist()], float)
        at, weight = at[weight != 0], weight[weight != 0]
        borders = np.searchsorted(at, words.rows)
        result = []
        for k in range(len(texts)):
            own = slice(borders[k], borders[k + 1])
            result.append(passages((at[own] - words.rows[k]).tolist(), weight[own].tolist()))
        return result, words.counts

    def significance(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """-ln of the share of clean texts of the length with such a passage."""
        level = (best - self.location[0] - self.location[1] * np.log1p(words)) / self.scale
        share = -np.expm1(-np.exp(-np.clip(level, -3, 700)))
        return np.minimum(-np.log(np.maximum(share, 1e-300)), MOST)

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        slope, start = self.logistic
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-slope * self.significance(best, words) - start))


def _highest(found: list[list[tuple[int, int, float]]]) -> np.ndarray:
    return np.array([max((w for _, _, w in own), default=0.0) for own in found], float)


def _calibrated(weights: dict[str, float], best: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the distribution to the clean texts, then the logistic function to all."""
    length, clean = np.log1p(words), ~toxic
    slope = max(0.0, np.polyfit(length[clean], best[clean], 1)[0]) if np.ptp(length[clean]) > 0 else 0.0
    rest = best[clean] - slope * length[clean]
    scale = max(rest.std() * math.sqrt(6) / math.pi, 0.1)
    model = ToxicityModel(weights, (rest.mean() - np.euler_gamma * scale, slope), scale)
    x = model.significance(best, words)
    # Targets just inside 0 and 1 keep the slope finite where the classes part.
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (clean.sum() + 2))
    design, line = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + 1e-6 * np.eye(2), design.T @ (target - p))
        line = line + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    model.logistic = (max(float(line[0]), 0.0), float(line[1]))
    return model


def _one_of_each(rows: DataFrame) -> DataFrame:
    """Leave out most copies: in them a rare word would look like a frequent one.

    Copies share the lowest or the highest hash of their four-word windows. A
    document that shares one by chance is no loss to a sample.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), LETTERS, powers)
                row = np.repeat(np.arange(part.num_rows), words.counts)
                key = words.codes.copy()
                for step in range(1, 4):
                    key[:-step] += np.where(row[step:] == row[:-step], words.codes[step:] * np.uint64(2 * step + 1), np.uint64(0))
                key = (key ^ key >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
                some, ends = np.flatnonzero(words.counts), np.zeros((2, part.num_rows), np.uint64)
                if len(some):
                    ends[0, some], ends[1, some] = (use.reduceat(key, words.rows[some]) for use in (np.minimum, np.maximum))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(own.view(np.int64)) for own in ends)], [*part.schema.names, "low", "high"])

    signed_rows = rows.mapInArrow(signed, "text string, toxic int, low bigint, high bigint")
    for end in ("low", "high"):
        signed_rows = signed_rows.groupBy(end).agg(F.min(F.struct("text", "toxic", "low", "high")).alias("one")).select("one.*")
    return signed_rows.select("text", "toxic")


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from about ``sample`` documents, dealt at random, whose ``toxic``
    is 1 or 0; rows with another or no label are ignored. Without documents of
    both labels the model gives every text the score 0."""
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    share = min(1.0, sample / max(rows.count(), 1))
    rows = _one_of_each(rows if share == 1 else rows.sample(share, seed=7))
    rows = stage(rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(CALIBRATED))), "labelled")
    counts = {(r["part"] > 0, r["toxic"]): r["count"] for r in rows.groupBy(F.col("part") > 0, "toxic").count().toDF("part", "toxic", "count").collect()}
    if len(counts) < 4:
        return ToxicityModel()
    usual = counts[True, 1] / (counts[True, 0] + counts[True, 1])

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), (Counter(), Counter())

        def taken() -> pa.RecordBatch:
            keys = list(seen[0].keys() | seen[1].keys())
            columns = [[k[:SHORTEST] for k in keys], keys, [seen[1][k] for k in keys], [seen[0][k] for k in keys]]
            for own in seen:
                own.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["stem", "key", "toxic", "clean"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), LETTERS, powers)
                texts = strings(words.data, words.starts, words.ends)
                for k, label in enumerate(part.column("toxic").to_pylist()):
                    own = texts[words.rows[k] : words.rows[k + 1]].unique().to_pylist()
                    seen[label].update({b for w in own for b in beginnings(w)})
                if len(seen[0]) + len(seen[1]) > 1_000_000:
                    yield taken()
        yield taken()

    def significant(own: pa.Table) -> pa.Table:
        """Walk one stem's beginnings from short to long."""
        share: dict[str, float] = {}
        for key, toxic, clean in sorted(zip(*(own[c].to_pylist() for c in ("key", "toxic", "clean"))), key=lambda row: len(row[0])):
            before = share_of(share, key)
            n = toxic + clean
            if abs(toxic - n * before) > DEVIATIONS * math.sqrt(n * before * (1 - before)):
                share[key] = (toxic + PRIOR * before) / (n + PRIOR)
        odds = [math.log(p / (1 - p) / (usual / (1 - usual))) for p in share.values()]
        return pa.table({"key": pa.array(list(share), pa.string()), "weight": pa.array(odds, pa.float64())})

    def share_of(share: dict[str, float], key: str) -> float:
        shorter = beginnings(key[:-1])[:-1] if key.endswith("$") else beginnings(key)[:-2]
        return next((share[b] for b in reversed(shorter) if b in share), usual)

    seen = rows.where("part > 0").mapInArrow(held, "stem string, key string, toxic bigint, clean bigint")
    seen = seen.groupBy("stem", "key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
    # The sample bounds what one stem, and the model, can hold.
    weights = {r["key"]: r["weight"] for r in seen.groupBy("stem").applyInArrow(significant, "key string, weight double").collect()}

    shared = rows.sparkSession.sparkContext.broadcast(ToxicityModel(weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                found, words = shared.value.found(part.column("text"), powers)
                yield pa.RecordBatch.from_arrays([pa.array(_highest(found)), pa.array(words.astype(np.int64)), part.column("toxic")], ["best", "words", "toxic"])

    known = rows.where("part = 0").select("text", "toxic").mapInArrow(best, "best double, words bigint, toxic int").toPandas()  # a part of the sample
    return _calibrated(weights, known["best"].to_numpy(), known["words"].to_numpy(), known["toxic"].to_numpy() == 1)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages``: the significant ones,
    each with its ``first`` word (from 0), number of ``words`` and ``weight``.
    Columns of these names are replaced. Null and empty texts have no passages
    and score lowest; one row per input row."""
    docs = docs.drop("toxicity", "toxic_passages")
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)
    result = docs.select("*", F.lit(0.0).alias("toxicity"), F.lit(None).cast(PASSAGES).alias("toxic_passages"))
    kind = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64()), ("weight", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, own = Powers(), shared.value
        for batch in batches:
            for part in slices(batch, text):
                found, words = own.found(part.column(text), powers)
                spans = []
                for passages_, n in zip(found, words):
                    sure = own.significance(np.array([w for _, _, w in passages_]), n) >= SIGNIFICANT if passages_ else ()
                    spans.append([{"first": a, "words": b - a + 1, "weight": w} for (a, b, w), s in zip(passages_, sure) if s])
                yield pa.RecordBatch.from_arrays([*map(part.column, columns), pa.array(own.probability(_highest(found), words)), pa.array(spans, kind)], [*columns, "toxicity", "toxic_passages"])

    return docs.mapInArrow(run, result.schema)
