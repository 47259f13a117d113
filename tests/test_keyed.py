"""Keyed table maintenance: upsert, matched-only update and column patch."""

from __future__ import annotations

from pyspark.sql import functions as F

from tryline.operators.keyed import patch_column, update_matched, upsert


def _rows(df, key="k"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_upsert_last_wins_and_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    updates = spark.createDataFrame([(2, None, 1), (2, "x", 2), (3, "c", 3)], "k int, v string, seq int")
    merged = upsert(target, updates, ["k"], [F.col("seq").desc()])
    got = {r["k"]: (r["v"], r["w"]) for r in merged.collect()}
    # Key 2 takes the best update (seq 2); w is not supplied, so it is kept.
    assert got == {1: ("a", 10), 2: ("x", 20), 3: ("c", None)}


def test_upsert_supplied_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    updates = spark.createDataFrame([(1, None)], "k int, v string")
    assert _rows(upsert(target, updates, ["k"])) == [(1, None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "z"), (4, "d"), (4, "d")], "k int, v string")
    once = upsert(target, updates, ["k"])
    twice = upsert(once, updates, ["k"])
    assert _rows(once) == _rows(twice) == [(1, "a"), (2, "z"), (4, "d")]


def test_update_matched_never_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, None), (9, "new")], "k int, v string")
    assert _rows(update_matched(target, updates, ["k"])) == [(1, "a"), (2, None)]


def test_patch_column_skips_empty_keys_and_values(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "k string, img string, other string")
    updates = spark.createDataFrame([("1", ""), ("", "zzz"), ("2", "new"), (None, "q")], "k string, img string")
    assert _rows(patch_column(target, updates, "k", "img")) == [("1", "a", "x"), ("2", "new", "y")]


def test_repeated_upserts_change_nothing(spark):
    """Null keys match each other, and of clashing rows the same one stays."""
    rows = spark.createDataFrame([("g1", None, 1), ("g1", "t", 2), ("g2", "t", 5), ("g2", "t", 3)], "game string, team string, n int")
    table = None
    for _ in range(3):
        table = upsert(table, rows, ["game", "team"])
        assert sorted(map(tuple, table.collect()), key=str) == sorted([("g1", None, 1), ("g1", "t", 2), ("g2", "t", 3)], key=str)
