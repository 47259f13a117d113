"""Versioned keyed tables: reruns, parts and unfinished versions."""

from __future__ import annotations

from tryline.sinks.buckets import BucketedTable
from tryline.sinks.store import KeyedStore


def test_upsert_rerun_gives_same_table(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    first = sorted(tuple(r) for r in store.upsert("t", rows, ["k"], part="p1").collect())
    second = sorted(tuple(r) for r in store.upsert("t", rows, ["k"], part="p1").collect())
    assert first == second == [(1, "a"), (2, "b")]
    assert store.metrics[-1]["offered"] == 3 and store.metrics[-1]["written"] == 2


def test_parts_are_upserted_separately(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"))
    store.upsert("t", spark.createDataFrame([(1, "a")], "k int, v string"), ["k"], part="p1")
    store.upsert("t", spark.createDataFrame([(1, "z")], "k int, v string"), ["k"], part="p2")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (1, "z")]


def test_unfinished_write_is_ignored(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), buckets=4)
    store.upsert("t", spark.createDataFrame([(1, "a")], "k int, v string"), ["k"], part="p1")
    # A data folder without a published pointer, as a failed job leaves.
    broken = tmp_path / "store" / "t" / "part=p1" / "data" / "000000000009-deadbeef" / "_bucket=0"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    store.upsert("t", spark.createDataFrame([(2, "b")], "k int, v string"), ["k"], part="p1")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), buckets=8)
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(200)], "k int, v string")
    store.upsert("t", rows, ["k"], part="p1")
    table = BucketedTable(spark, str(tmp_path / "store" / "t" / "part=p1"))
    before = table.pointers()
    assert len(before) == 8
    store.upsert("t", spark.createDataFrame([(7, "new")], "k int, v string"), ["k"], part="p1")
    after = table.pointers()
    changed = {b for b in after if after[b] != before[b]}
    assert len(changed) == 1
    got = {r["k"]: r["v"] for r in store.read("t").collect()}
    assert len(got) == 200 and got[7] == "new" and got[8] == "v8"


def test_append_adds_without_rewriting(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    store.append("d", rows)
    out = store.append("d", rows)
    # Re-fetches give repeated rows, as an append keeps them.
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "a")]
    folders = list((tmp_path / "store" / "d" / "part=_shared" / "appended").iterdir())
    assert len(folders) == 2
