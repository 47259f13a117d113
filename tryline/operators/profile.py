"""Data-quality and distribution operators: column profiles, repeat counts,
box-plot numbers, histograms and coverage shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _unpivot_stats(stats: DataFrame, columns: list[str], prefix_fields: dict[str, str], id_cols: list[str]) -> DataFrame:
    """Turn one wide stats row (per group) into one row per column."""
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{p}__{i}").alias(name) for p, name in prefix_fields.items()],
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(*id_cols, F.inline(arr))


def column_profile(df: DataFrame, keys: list[str] | None = None, by: str | None = None) -> DataFrame:
    """Per column: type name, declared-key flag, null percentage (null for an
    empty table) and repeats (rows minus distinct values, null counting as
    one value). All columns are measured in one aggregation pass."""
    keys = keys or []
    columns = [c for c in df.columns if c != by]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"nn__{i}"))
        aggs.append(F.count_distinct(F.struct(F.col(c))).alias(f"nd__{i}"))
    stats = (df.groupBy(by) if by else df.groupBy()).agg(*aggs)
    if not by:
        stats = stats.withColumn("_all", F.lit(None).cast("string"))
    long = _unpivot_stats(stats, columns, {"nn": "non_null", "nd": "distinct"}, [by or "_all", "rows"])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    out = long.select(
        *([F.col(by)] if by else []),
        "column_name",
        type_map[F.col("column_name")].alias("datatype"),
        F.col("column_name").isin(*keys).alias("is_key") if keys else F.lit(False).alias("is_key"),
        F.try_divide(100.0 * (F.col("rows") - F.col("non_null")), F.col("rows")).cast("double").alias("null_pct"),
        (F.col("rows") - F.col("distinct")).alias("repeats"),
    )
    return out


def null_percentages(df: DataFrame) -> DataFrame:
    """Null percentage of every top-level column; a struct counts as null only
    when the whole struct is null, an empty map is not null."""
    columns = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"nn__{i}") for i, c in enumerate(columns)])
    long = _unpivot_stats(stats, columns, {"nn": "non_null"}, ["rows"])
    return long.select(
        "column_name",
        F.try_divide(100.0 * (F.col("rows") - F.col("non_null")), F.col("rows")).cast("double").alias("null_pct"),
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Per column: rows minus distinct values (null as one value, exact text)."""
    columns = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(F.struct(F.col(c))).alias(f"nd__{i}") for i, c in enumerate(columns)],
    )
    long = _unpivot_stats(stats, columns, {"nd": "distinct"}, ["rows"])
    repeats = (F.col("rows") - F.col("distinct")).cast("bigint")
    return long.select("column_name", repeats.alias("repeats"), (repeats > 0).alias("has_repeats"))


def frequency_table(values: DataFrame, column: str) -> DataFrame:
    """(v, c, below, n): each distinct value, its count, how many values sort
    before it and the total. Ratings have few distinct values, so the running
    total runs over a small table, never over the raw rows."""
    freq = values.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    before = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return freq.select(
        "v",
        "c",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("below"),
        F.sum("c").over(everything).alias("n"),
    )


def _everything():
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _value_at_rank(rank):
    """Over the whole frequency table: the value whose 0-based rank range
    holds ``rank``."""
    hit = (F.col("below") <= rank) & (rank < F.col("below") + F.col("c"))
    return F.max(F.when(hit, F.col("v"))).over(_everything())


def with_quantiles(freq: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Add linear-interpolated quantiles (rank h = (n - 1) p), named by the
    keys of ``probs``, to every row of a frequency table."""
    cols = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = _value_at_rank(F.floor(h)), _value_at_rank(F.ceil(h))
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).cast("double").alias(name))
    return freq.select("*", *cols)


def box_summary(values: DataFrame, column: str) -> DataFrame:
    """Box-plot numbers: n, quartiles, 1.5 IQR whiskers (the extreme values
    inside the fences) and the outlier count, in one row."""
    q = with_quantiles(frequency_table(values, column), {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col("v") >= F.col("q1") - 1.5 * iqr) & (F.col("v") <= F.col("q3") + 1.5 * iqr)
    return q.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).cast("double").alias("low_whisker"),
        F.max(F.when(inside, F.col("v"))).cast("double").alias("high_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; bin 1 starts at
    the minimum and the maximum falls in the last bin. Empty bins are listed
    with count 0. Values are first reduced to their distinct counts, so the
    bounds come from a small table."""
    freq = frequency_table(values, column).select(
        F.col("v").cast("double").alias("x"),
        "c",
        F.min("v").over(_everything()).cast("double").alias("lo"),
        F.max("v").over(_everything()).cast("double").alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counted = freq.groupBy(bin_of.alias("bin")).agg(F.sum("c").alias("count"))
    all_bins = freq.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).filter(F.col("lo").isNotNull())
    all_bins = all_bins.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def coverage_share(df: DataFrame, group: str, entity: str, flag) -> DataFrame:
    """Per group: distinct entities, distinct entities with ``flag`` true and
    their share."""
    return df.groupBy(group).agg(
        F.count_distinct(entity).alias("athletes"),
        F.count_distinct(F.when(flag, F.col(entity))).alias("with_image"),
    ).select(
        group,
        "athletes",
        "with_image",
        F.try_divide(F.col("with_image").cast("double"), F.col("athletes")).alias("share"),
    )
