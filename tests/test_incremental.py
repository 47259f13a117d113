"""Loads that go on from the last one."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tryline import jobs
from tryline.plans.model import GAME_COLUMNS, TABLE_KEYS
from tryline.settings import DEFAULT
from tryline.sinks.store import KeyedStore

DERIVED = ["kickoff_time", "game_key", "season"]


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def _files(root):
    return {(f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(root) for f in names}


@pytest.mark.parametrize("since", ["2024-06-01 12:00:00"])
def test_two_loads_equal_one(spark, tmp_path, sf_small, since):
    settings = replace(DEFAULT, store=str(tmp_path))
    changed = jobs.incremental_feed_load(spark, sf_small, since, settings)
    store, whole = KeyedStore(spark, f"{tmp_path}/feeds"), KeyedStore(spark, f"{tmp_path}/whole")
    jobs._model(spark, sf_small).write(whole)
    quarantined = whole.read("quarantined_games").count()
    for name in TABLE_KEYS:
        once, twice = whole.read(name), store.read(name)
        if not quarantined:
            assert _rows(once.drop(*DERIVED)) == _rows(twice.drop(*DERIVED)), name
    once = {r["game_id"]: r for r in whole.read("games_seasons").select(*GAME_COLUMNS).collect()}
    twice = {r["game_id"]: r for r in store.read("games_seasons").select(*GAME_COLUMNS).collect()}
    assert once.items() <= twice.items()

    early = spark.read.parquet(f"{sf_small}/feed_files.parquet").where(F.col("landed_at") <= since)
    first = jobs.MatchModel(jobs._catalog(spark, sf_small).replaced("feed_files", early), jobs.PROVIDERS, DEFAULT.mlr)
    first = {r["game_id"]: r for r in first.games().collect()}
    wanted = {g: "inserted" if g not in first else "unchanged" if first[g] == r else "updated" for g, r in twice.items()}
    assert {r["game_id"]: r["change"] for r in changed.collect()} == wanted
    assert "inserted" in wanted.values() and "unchanged" in wanted.values()

    before = _files(tmp_path)
    again = jobs.incremental_feed_load(spark, sf_small, since, settings)
    assert _files(tmp_path) == before
    assert {r["change"] for r in again.collect()} == {"unchanged"}


def test_other_seasons_files_stay(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(f"g{k}", 2023 + k % 2, k) for k in range(40)], "game_id string, season int, n int")
    store.replace_games("facts", rows, rows)
    old = {f for f in _files(tmp_path) if f[0].endswith(".parquet")}
    new = spark.createDataFrame([("g1", 2024, 100), ("g1", 2024, 101)], rows.schema)
    store.replace_games("facts", new, new)
    assert old <= _files(tmp_path)
    got = sorted((r["game_id"], r["n"]) for r in store.read("facts").collect())
    assert got == sorted([(f"g{k}", k) for k in range(40) if k != 1] + [("g1", 100), ("g1", 101)])
    moved = spark.createDataFrame([("g1", 2023, 5)], rows.schema)
    store.replace_games("facts", moved, moved.union(new.limit(1)))
    assert store.read("facts").where("game_id = 'g1'").collect() == moved.select(*store.read("facts").columns).collect()
