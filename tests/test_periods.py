"""Totals, periods, prices at kickoff and spells against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.plans import fixtures, timeline
from tryline.sources import documents
from tryline.streaming.live import arrival_gaps_stream, play_spells_stream


def test_squad_value_at_kickoff(spark):
    def at(day):
        return dt.datetime(2024, 1, day, 15)

    athletes = spark.createDataFrame([(k,) for k in ("p1", "p2", "p3")], "src string")
    ids = {r["src"]: r["id"] for r in athletes.select("src", stable_id("src", F.lit("urc")).alias("id")).collect()}
    prices = [(1, "p1", 10.0, at(1)), (2, "p1", 99.0, at(5)), (3, "p1", None, at(3)), (4, "p2", 7.0, at(4)), (5, "p2", 8.0, at(4)), (6, "p2", 5.0, at(2)), (7, "p3", 50.0, at(9)), (8, "p1", 10.0, at(1))]
    updates = spark.createDataFrame([(i, "urc", p, "g", v, t) for i, p, v, t in prices], "price_id long, data_source string, source_athlete_id string, source_game_id string, updated_price double, updated_at timestamp")
    games = spark.createDataFrame([("g1", at(4)), ("g2", at(5)), ("g0", None)], "game_id string, kickoff_time timestamp_ntz")
    rosters = spark.createDataFrame([(g, t, ids[p]) for g in ("g0", "g1", "g2") for t, p in (("A", "p1"), ("A", "p2"), ("A", "p2"), ("B", "p3"))], "game_id string, team_id string, athlete_id string")
    assert {tuple(r) for r in fixtures.squad_value_at_kickoff(games, rosters, updates).collect()} == {("A", "g1", 2, 18.0), ("A", "g2", 2, 107.0), ("B", "g1", 0, None), ("B", "g2", 0, None)}
    assert {r["value"] for r in fixtures.squad_value_at_kickoff(games, rosters, updates, k=1).collect()} == {10.0, 99.0, None}


EVENTS = "arrival_id long, game_key string, event_id string, match_time_ms long, match_time double, time_of_day string, home_team_score long, away_team_score long, received_at timestamp"


def _events():
    """Made-up events of four games, a third of them sent again later."""
    rng, rows = np.random.default_rng(10), []
    for g in range(4):
        clock, at, score = 0, dt.datetime(2024, 1, 1, 12) + dt.timedelta(minutes=20 * g), [0, 0]
        for k in range(60):
            clock += int(rng.choice([1000, 20_000, 30_000, 30_001, 200_000]))
            at += dt.timedelta(seconds=int(rng.choice([0, 5, 60, 120, 121, 300], p=[0.1, 0.4, 0.3, 0.1, 0.05, 0.05])))
            score[rng.integers(0, 2)] += int(rng.choice([0, 0, 0, 5]))
            row = (f"g{g}", f"e{k}", clock, clock / 60_000, "", *score)
            rows.append((*row, at))
            if k % 3 == 0:
                rows.append((*row, at + dt.timedelta(seconds=int(rng.integers(0, 2000)))))
    rows.sort(key=lambda r: r[-1])
    return [(k, *r) for k, r in enumerate(rows)]


def _plain_spells(rows):
    result = set()
    for game in {r[1] for r in rows}:
        own = sorted({r[2]: r for r in reversed(rows) if r[1] == game}.values(), key=lambda r: (r[3], r[5], r[2]))
        spells = [[own[0]]]
        for a, b in zip(own, own[1:]):
            spells.append([b]) if b[3] - a[3] > 30_000 else spells[-1].append(b)
        home = away = 0
        for s in spells:
            result.add((game, s[0][3], s[-1][3], len(s), s[-1][6] - home, s[-1][7] - away))
            home, away = s[-1][6], s[-1][7]
    return result


def _plain_silences(rows):
    newest, result = max(r[-1] for r in rows), set()
    for game in {r[1] for r in rows}:
        times = sorted({r[-1] for r in rows if r[1] == game})
        for at, following in zip(times, [*times[1:], None]):
            minute = max(r[4] for r in rows if r[1] == game and r[-1] <= at)
            if minute < 80 and ((following or newest) - at).total_seconds() > 120:
                result.add((game, at, minute, following))
    return result


def test_spells_and_silences_in_batch_and_stream(spark, tmp_path):
    rows = _events()
    events = spark.createDataFrame(rows, EVENTS)
    assert {tuple(r) for r in timeline.play_spells(events).collect()} == _plain_spells(rows)
    assert {tuple(r) for r in timeline.silent_games(timeline.arrival_gaps(events)).collect()} == _plain_silences(rows)

    spells = play_spells_stream(spark, str(tmp_path / "spells"), events.schema, buckets=3, expire_after="10 minutes")
    gaps = arrival_gaps_stream(spark, str(tmp_path / "gaps"), events.schema, buckets=3, expire_after="10 minutes")
    for batch, part in enumerate((rows[:150], rows[150:170], rows[150:170], rows[170:])):  # one batch is repeated
        for stream in (spells, gaps):
            stream.process(spark.createDataFrame(part, EVENTS), batch)
        so_far = rows[: (150, 170, 170, len(rows))[batch]]
        assert {tuple(r) for r in spells.table("play_spells").collect()} == _plain_spells(so_far)
        silent = timeline.silent_games(gaps.table("arrival_gaps")).collect()
        assert len(silent) == len(set(silent)) and {tuple(r) for r in silent} == _plain_silences(so_far)


def test_stored_files_are_listed(spark, tmp_path):
    files = [("a/2024/x y.json", "é"), ("a/z.JSON", "1"), ("a/empty.json", ""), ("b/null.json", None), ("top.json", "{}"), ("a%20b/ü.json", "abc")]
    root = str(tmp_path / "landed")
    assert documents.store_files(spark.createDataFrame(files, "path string, body string"), root) == 6
    sizes = {p: len((b or "").encode()) for p, b in files}
    listed = lambda *a: {r["path"]: r["n_bytes"] for r in documents.list_files(spark, root, *a).collect()}
    assert listed() == sizes
    assert listed("a/", ".json") == {p: n for p, n in sizes.items() if p.startswith("a/") and p.endswith(".json")}
