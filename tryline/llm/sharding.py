"""Deal documents to training shards of near-equal bytes, tokens and rows.

Equal texts form a group that stays together. Groups are placed by vector bin
packing: the largest first, each on the shard where the dot product of its
size and the shard's residual capacity is highest. Groups far smaller than a
shard are bundled by their hash, and a group too large to balance is cut into
pieces, so the number of units to place does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.numbering import numbered
from tryline.session import stage

#: Bundles of small groups per shard. A group above a bundle's mean share of
#: any measure is a unit of its own.
BUNDLES = 1024
#: Parts of a shard that a piece of a cut group fills.
PIECES = 4

MEASURES = ["size", "tokens", "one"]


def place_units(units: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``units`` has a column for each measure."""
    shares = units / np.maximum(units.sum(axis=0), 1) * shards  # 1: all that one shard holds
    residual = np.ones((shards, shares.shape[1]))
    chosen = np.zeros(len(units), np.int64)
    for k in np.argsort(-shares.max(axis=1), kind="stable"):
        fits = (residual >= shares[k]).all(axis=1)
        score = residual @ shares[k]
        # Where nothing fits any more, the least overfull shard takes it.
        chosen[k] = np.argmax(np.where(fits, score, -np.inf)) if fits.any() else np.argmax((residual - shares[k]).min(axis=1))
        residual[chosen[k]] -= shares[k]
    return chosen


def assign_shards(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Columns ``doc_id``, ``size`` (UTF-8 bytes and one for the border),
    ``tokens`` (words between white space), ``text_crc32``, ``shard`` from 0
    and ``slot``, the place in the shard, gapless from 0.

    Equal texts share a shard unless they make up more than half of one. A null
    text counts as empty. Repeated rows are placed each on their own; an empty
    table gives an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.regexp_count(body, F.lit(r"[^ \t-\r]+")).cast("long").alias("tokens"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    )
    rows = stage(rows.withColumn("one", F.lit(1)), "sizes")
    groups = rows.groupBy("group").agg(*(F.sum(m).alias(m) for m in MEASURES))
    totals = groups.agg(*(F.sum(m).alias(m) for m in MEASURES)).first()
    share = F.greatest(*(F.col(m) / F.lit(max(totals[m] or 0, 1)) for m in MEASURES)) * shards
    # At most BUNDLES * shards * len(MEASURES) groups are this large.
    large = groups.select("group", share.alias("share")).where(F.col("share") > 1 / BUNDLES)
    pieces = F.when(F.col("share") > 0.5, F.ceil(F.col("share") * PIECES)).otherwise(1)
    large = large.select("group", pieces.alias("pieces"))
    own = F.col("pieces").isNotNull()
    rows = rows.join(large, "group", "left").select(
        *rows.columns,
        F.when(own, F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES * shards))).alias("unit"),
        F.when(own, F.pmod(F.xxhash64(doc_id), F.col("pieces"))).otherwise(-1).alias("piece"),
    )
    units = rows.groupBy("unit", "piece").agg(*(F.sum(m).alias(m) for m in MEASURES)).orderBy("unit", "piece").toPandas()
    units["shard"] = place_units(units[MEASURES].to_numpy(float), shards)
    placed = docs.sparkSession.createDataFrame(units[["unit", "piece", "shard"]], "unit long, piece long, shard int")
    dealt = stage(rows.join(placed, ["unit", "piece"]).select(doc_id, "size", "tokens", "text_crc32", "group", "shard"), "shards")
    return numbered(dealt, "shard", [doc_id, "group"], "slot").drop("group")
