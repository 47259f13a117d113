"""Keyed maintenance of tables: last-row-wins dedup, upsert, matched-only
update and single-column patch, all as joins (no row-at-a-time writes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.sources.documents import latest_by


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key. ``order`` sorts best first; without one, the smallest
    row by its other columns in turn stays, so a rerun picks the same."""
    if order is None:
        order = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys] or [F.lit(1)]
    return latest_by(df, keys, order)


def _join_updates(target: DataFrame, updates: DataFrame, keys: list[str], value_cols: list[str], how: str) -> DataFrame:
    """Join updates on all keys, where a null key equals a null key. Their
    columns are named ``__k_`` and ``__u_``; ``__matched`` marks them."""
    u = updates.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[F.col(c).alias(f"__u_{c}") for c in value_cols],
        F.lit(True).alias("__matched"),
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return target.join(u, same, how)


def upsert(
    target: DataFrame | None,
    updates: DataFrame,
    keys: list[str],
    order: list[Column] | None = None,
    deduplicated: bool = False,
) -> DataFrame:
    """Insert or update by key.

    The best update per key (by ``order``) wins. Columns the updates supply
    replace the target's, and a supplied null overwrites; columns the updates
    lack keep their old values. Target rows without an update are kept.
    """
    if not deduplicated:
        updates = latest_by_key(updates, keys, order)
    if target is None:
        return updates
    value_cols = [c for c in updates.columns if c not in keys]
    joined = _join_updates(target, updates, keys, value_cols, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(c), F.col(f"__k_{c}")).alias(c))
        elif c in value_cols:
            out.append(F.when(F.col("__matched"), F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(f"__u_{c}").alias(c) for c in value_cols if c not in target.columns]
    return joined.select(*out, *extra)


def update_matched(target: DataFrame, updates: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Update target rows that have an update (nulls included); never insert."""
    updates = latest_by_key(updates, keys, order)
    value_cols = [c for c in updates.columns if c not in keys and c in target.columns]
    joined = _join_updates(target, updates, keys, value_cols, "left")
    return joined.select(
        *[
            F.when(F.col("__matched"), F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c)
            if c in value_cols
            else F.col(c)
            for c in target.columns
        ]
    )


def patch_column(target: DataFrame, updates: DataFrame, key: str, column: str, order: list[Column] | None = None) -> DataFrame:
    """Set one column from updates, skipping updates with an empty or null key
    or value; other columns never change."""
    usable = updates.filter(
        F.col(key).isNotNull() & (F.trim(F.col(key)) != "") & F.col(column).isNotNull() & (F.trim(F.col(column)) != "")
    )
    usable = latest_by_key(usable.select(key, column, *[c for c in usable.columns if c not in (key, column)]), [key], order)
    u = usable.select(key, F.col(column).alias("__patch"))
    joined = target.join(u, key, "left")
    return joined.select(
        *[F.coalesce(F.col("__patch"), F.col(c)).alias(c) if c == column else F.col(c) for c in target.columns]
    )
