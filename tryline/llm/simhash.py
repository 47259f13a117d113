"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by meeting in the
middle: each distinct fingerprint is sent to every 64-bit value within half the
allowed distance. Two fingerprints are within the full distance exactly if they
meet at some value. At one value all are within the full distance of each
other, so a link from each to the smallest keeps every group together, and no
more of them can meet there than there are values in the ball: no bucket grows
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.components import connected_components
from tryline.llm.words import slices
from tryline.llm.xxh64 import xxh64
from tryline.session import stage

SEED = 42


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text: a bit is set if more than
    half of the text's shingle hashes have it. ASCII letters count as lower
    case; a text with fewer words than a shingle is one shingle, a text without
    words has fingerprint zero."""
    words = [(text or "").encode().lower().split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for own in words for w in own]
    ends = np.cumsum([len(w) + 1 for w in flat], dtype=np.int64) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(flat) else ends
    # Shingle k of a text covers the words from its k-th on; a short text has one.
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.arange(shingles.sum()) + np.repeat(np.cumsum(counts) - counts - np.cumsum(shingles) + shingles, shingles)
    last = first + np.repeat(np.minimum(counts, shingle), shingles) - 1
    hashes = xxh64(b" ".join(flat), starts[first], ends[last], SEED)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    prints, done = np.zeros(len(texts), np.uint64), 0
    for row, own in enumerate(shingles.tolist()):
        if own:
            ones = bits[done : done + own].sum(axis=0, dtype=np.int64)
            prints[row] = np.packbits(2 * ones > own).view(">u8")[0]
            done += own
    return prints


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash bits as a signed long (a column of that
    name is replaced). Null and empty texts have fingerprint zero."""
    docs = docs.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                prints = fingerprints_of(part.column(text).to_pylist(), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(prints)], [*part.schema.names, "fingerprint"])

    return docs.mapInArrow(add, docs.select("*", F.lit(0).cast("long").alias("fingerprint")).schema)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``fingerprint``, ``near``) that connect all distinct fingerprints
    which differ in at most ``max_bits`` bits, directly or through others."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: a ball of half the distance around each fingerprint")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = np.array(flips, np.uint64).view(np.int64).tolist()
    balls = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("variant")
    )
    return (
        balls.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("variant")).alias("near"))
        .where("fingerprint != near")
        .distinct()
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= max_bits)
    )


def near_duplicates(prints: DataFrame, max_bits: int = 2, doc_id: str = "doc_id") -> DataFrame:
    """Add ``component_id``, the smallest id among all documents that can be
    reached through fingerprints at most ``max_bits`` bits apart.

    ``prints`` has a ``fingerprint`` column and should be a stored table, as it
    is read several times. Equal fingerprints, repeated rows and texts without
    words belong together; a null id is never the smallest, and a component
    with null ids only has a null ``component_id``. One row per input row.
    """
    prints = prints.drop("component_id")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("low")).join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = smallest.groupBy("root").agg(F.min("low").alias("component_id"))
    members = smallest.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(*prints.columns, "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest
    id (nulls last; among repeated rows any one). Columns stay as they are."""
    stored = stage(with_fingerprints(docs, text, shingle).withColumn("simhash_row", F.monotonically_increasing_id()), "fingerprints")
    prints = stored.select("fingerprint", "simhash_row", F.struct(F.col(doc_id).isNull(), doc_id, "simhash_row").alias("simhash_order"))
    groups = near_duplicates(prints, max_bits, "simhash_order")
    losers = groups.where("simhash_order != component_id").select("simhash_row")
    return stored.join(losers, "simhash_row", "left_anti").select(*docs.columns)
