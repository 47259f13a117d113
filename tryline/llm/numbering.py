"""Gapless row numbers within keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the row's number from 0 within ``key`` (not null).

    Each key's rows are dealt to parts by their order columns, numbered within
    the part and shifted by the sizes of the parts before it, so that no task
    holds a whole key. Rows that agree in all order columns are numbered in any
    order. ``rows`` is read twice and should be a stored table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in rows.columns if c != name]
    rows = rows.withColumn("numbering_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = rows.groupBy(key, "numbering_part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(key).orderBy("numbering_part")) - F.col("size")
    within = F.row_number().over(Window.partitionBy(key, "numbering_part").orderBy(*order)) - 1
    shifts = sizes.select(key, "numbering_part", before.alias("numbering_shift"))
    return (
        rows.withColumn(name, within)
        .join(shifts, [key, "numbering_part"])
        .select(*columns, (F.col(name) + F.col("numbering_shift")).alias(name))
    )
