"""Connected components of a link table, as Spark joins.

Each round hangs every node on the smallest node it is linked to, first from
the larger neighbours, then from the smaller ones. The rounds needed grow with
the logarithm of the longest chain. Each round's links are written to the
shared checkpoint folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.session import stage


def _lowest(links: DataFrame) -> DataFrame:
    """Each row's (node, other) with the smallest node among node and its others."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lowest.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of the component) for
    every node that has a link. ``links`` holds two columns of one ordered
    type; repeated links, both directions and links to oneself are allowed,
    rows with a null are ignored."""
    left, right = links.columns
    links = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    links = stage(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root")).union(links.select("other", "other").distinct())
        before = state
        both = links.union(links.select("other", "node"))
        large = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = _lowest(large)
        links = stage(
            small.select(F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("link"))
            .select("link.*")
            .where("node != other")
            .distinct(),
            "links",
        )
