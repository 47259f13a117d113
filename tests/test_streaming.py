"""Streams equal their batch jobs across micro-batch splits and restarts."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tryline import jobs
from tryline.plans import timeline
from tryline.settings import DEFAULT
from tryline.sources.tables import Catalog
from tryline.sinks.buckets import BucketedTable
from tryline.streaming.games import GameStream
from tryline.streaming.live import live_events_stream, rejected_snapshot_stream, snapshot_files, snapshot_stream
from tryline.sources.documents import FILE_COLUMNS

EVENT_SCHEMA = (
    "arrival_id long, game_key string, event_id string, name string, match_time_ms long, match_time double, "
    "time_of_day string, home_team_score long, away_team_score long, options map<string,string>, "
    "team struct<teamId:string,name:string>, player_one struct<playerId:string,fullname:string>, "
    "player_two struct<playerId:string,fullname:string>, received_at timestamp"
)


def _made_up_events():
    """Invented events of two games, with a resent copy, a late event that
    moves a game's first clock value, a key clash and events without players
    or team."""
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)

    def p(i):
        return {"playerId": f"p{i}", "fullname": f"Player {i}"}

    team = {"teamId": "t1", "name": "Team One"}
    rows = []

    def ev(aid, game, eid, name, ms, tod, hs, as_, opts, tm, p1, p2, late=0):
        rows.append((aid, game, eid, name, ms, ms / 60000.0, tod, hs, as_, opts, tm, p1, p2,
                     t0 + dt.timedelta(seconds=aid + late)))

    ev(1, "g1", "e1", "Tackle", 60_000, "2024-05-01T12:01:00.000", 0, 0, None, team, p(1), None)
    ev(2, "g1", "e2", "Tackler Entry", 90_000, "2024-05-01T12:01:30.000", 0, 0, {"entryType": "Dominant"}, team, p(2), p(3))
    ev(3, "g1", "e3", "Line Break", 90_000, "2024-05-01T12:01:30.000", 5, 0, {}, None, None, p(4))
    ev(4, "g1", "e4", "Kick", 120_000, "2024-05-01T12:02:00.000", 5, 0, None, team, None, None)
    ev(5, "g1", "e2", "Tackler Entry", 90_000, "2024-05-01T12:01:30.000", 0, 0, {"entryType": "Dominant"}, team, p(2), p(3))
    ev(6, "g2", "f1", "Tackle", 300_000, "2024-05-01T13:05:00.000", 0, 0, None, team, p(5), None)
    ev(7, "g2", "f2", "Tackle", 300_500, "2024-05-01T13:05:00.000", 0, 3, None, team, p(5), None)
    # Arrives last but happened first: every game time of g1 moves.
    ev(8, "g1", "e0", "Kick Off", 30_000, "2024-05-01T12:00:30.000", 0, 0, None, team, p(6), None, late=3600)
    # Much later again: with a short expiry g2 has been finished by now and
    # its state must come back from the archive.
    ev(9, "g2", "f0", "Kick Off", 1_000, "2024-05-01T13:00:01.000", 0, 0, None, team, p(7), None, late=7200)
    return rows


def _write_files(spark, rows, folder, per_file):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    for i in range(0, len(rows), per_file):
        part = spark.createDataFrame(rows[i:i + per_file], EVENT_SCHEMA)
        part.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part-{i:04d}")
    return df


def _source(spark, folder, schema):
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(folder)
    )


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(("expire_after", "buckets"), [(None, 2), ("10 minutes", 1)])
def test_live_events_stream_equals_batch_after_restart(spark, tmp_path, expire_after, buckets):
    rows = _made_up_events()
    src = tmp_path / "events"
    root = str(tmp_path / "out")
    # First run sees the first five events, one file per micro-batch.
    _write_files(spark, rows[:5], str(src / "a"), 2)
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    stream = live_events_stream(spark, root, schema, buckets=buckets, expire_after=expire_after)
    stream.run(_source(spark, str(src), schema), f"{root}/checkpoint").awaitTermination()
    # Restart: the rest lands, including a late event; a new query resumes.
    _write_files(spark, rows[5:], str(src / "b"), 1)
    stream = live_events_stream(spark, root, schema, buckets=buckets, expire_after=expire_after)
    stream.run(_source(spark, str(src), schema), f"{root}/checkpoint").awaitTermination()

    want = timeline.live_event_facts(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = stream.table("live_events")
    cols = timeline.LIVE_FACT_COLUMNS
    assert _sorted(got, cols) == _sorted(want, cols)
    assert got.count() == got.select(*timeline.LIVE_FACT_KEY).distinct().count()
    if expire_after:
        # g1 went quiet long before the last arrival, so it is finished.
        assert stream.archive.read().select("game_key").distinct().collect()[0][0] == "g1"


def test_snapshot_stream_equals_batch(spark, tmp_path, sf_small):
    cat = Catalog(spark, sf_small)
    files = cat.feed_files
    folder = str(tmp_path / "files")
    files.withColumn("f", F.pmod(F.col("file_id"), F.lit(3))).write.partitionBy("f").parquet(folder)
    root = str(tmp_path / "out")
    src = snapshot_files(
        spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(folder)
    ).select(*FILE_COLUMNS)
    stream = snapshot_stream(spark, root, src.schema, buckets=4)
    stream.run(src, f"{root}/checkpoint").awaitTermination()
    want = timeline.snapshot_metrics(Catalog(spark, sf_small))
    cols = timeline.SNAPSHOT_COLUMNS
    assert _sorted(stream.table("snapshot_metrics"), cols) == _sorted(want, cols)


def test_a_failed_batch_is_repeated_without_loss(spark, tmp_path, monkeypatch):
    """A batch stops after each publish step in turn; its retry makes up for it."""
    schema = StructType.fromDDL("game string, event int, at timestamp")
    t0 = dt.datetime(2024, 5, 1)
    batches = [[("g1", 1, t0), ("g2", 1, t0)], [("g1", 2, t0 + dt.timedelta(days=3))], [("g2", 2, t0 + dt.timedelta(days=3)), ("g3", 1, t0 + dt.timedelta(days=9))]]
    publish = BucketedTable._publish

    def results(fail_at):
        def counts(state):
            return state.groupBy(F.col("game").alias("_game"), "game").agg(F.count("*").alias("n"))

        stream = GameStream(spark, f"{tmp_path}/{fail_at}", schema, ["game", "event"], [F.col("at")], F.col("game"), {"counts": counts}, 2, "at", "1 day")
        done = 0

        def failing(self, pointers):
            nonlocal done
            done += 1
            if done == fail_at:
                raise OSError("made-up failure between two tables")
            publish(self, pointers)

        monkeypatch.setattr(BucketedTable, "_publish", failing)
        for number, rows in enumerate(batches):
            batch = spark.createDataFrame(rows, schema)
            try:
                stream.process(batch, number)
            except OSError:
                stream.process(batch, number)
        kept = stream.state.read().unionByName(stream.archive.read())
        return sorted(map(tuple, stream.table("counts").collect())), sorted(map(tuple, kept.select("game", "event").collect()))

    whole = results(0)
    assert whole[0] == [("g1", 2), ("g2", 2), ("g3", 1)]
    for step in range(1, 10):
        assert results(step) == whole, step


def test_rejected_snapshots_are_judged_by_landing(spark, tmp_path):
    """File names and bodies are made up, some broken on purpose."""
    t0 = dt.datetime(2024, 5, 1)
    good = "mlr/snapshots/2024/g1_2024-05-01T12-00-00.json"
    rows = [
        (1, good, '{"teams": ', None), (2, good, '{"teams": []}', None), (3, good, "", None), (4, good, "{} x", None), (5, good, "[]", None),
        (6, "mlr/snapshots/2024/g1_2024-05-41_12-00-00.json", "{}", None), (7, "mlr/snapshots/2024/g1.json", "{}", None), (8, "mlr/snapshots/2024/g1_2024-05-01_12-00-00.json", "{}", None),
    ]
    files = spark.createDataFrame([(i, p, "mlr", "snapshot", t0, b) for i, p, b, _ in rows], "file_id long, path string, provider string, kind string, landed_at timestamp, body string")
    stream = rejected_snapshot_stream(spark, str(tmp_path), files.schema, 2)
    stream.process(files.where("file_id < 5"), 0)
    stream.process(files.where("file_id >= 5"), 1)
    got = {r.file_id: r.reason for r in stream.table("rejected_snapshots").collect()}
    assert got == {1: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json", 6: "invalid_name", 7: "invalid_name"}


@pytest.fixture(scope="module")
def tables_in_files(spark, sf_small, tmp_path_factory):
    """The landed tables, each streamed one in four files."""
    root = tmp_path_factory.mktemp("in-files")
    for name in os.listdir(sf_small):
        if name in ("timeline_events.parquet", "feed_files.parquet"):
            spark.read.parquet(f"{sf_small}/{name}").repartition(4).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{sf_small}/{name}", root / name)
    return str(root)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        ("stream_live_odds", "stream-win-probability"),
        ("stream_win_probability", "stream-win-probability"),
        ("stream_live_events", "stream-live-events"),
        ("stream_silent_games", "stream-silent-games"),
        ("stream_play_spells", "stream-play-spells"),
        ("stream_snapshots", "stream-snapshots"),
        ("stream_quarantined_snapshots", "stream-quarantined-snapshots"),
    ],
)
def test_waiting_files_are_taken_together(spark, tables_in_files, sf_small, tmp_path, job, folder):
    """Each batch rewrites tables, so their number must not follow the files."""
    run = getattr(jobs, job)
    got = run(spark, tables_in_files, dataclasses.replace(DEFAULT, store=str(tmp_path / "files")))
    assert [f for f in os.listdir(tmp_path / "files" / folder / "checkpoint" / "commits") if f.isdigit()] == ["0"]
    want = run(spark, sf_small, dataclasses.replace(DEFAULT, store=str(tmp_path / "whole")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_large_backlog_is_one_batch(spark, tmp_path):
    """The files count as 2 GiB each but take no space: there is a hole between
    their rows and their footer."""
    folder = tmp_path / "numbers.parquet"
    folder.mkdir()
    for k in range(3):
        path = folder / f"part-{k}.parquet"
        pq.write_table(pa.table({"n": [k]}), path)
        data = path.read_bytes()
        footer = data[-8 - int.from_bytes(data[-8:-4], "little"):]
        with path.open("r+b") as file:
            file.seek(2 << 30)
            file.write(footer)
    batches = []
    source = Catalog(spark, str(tmp_path)).stream("numbers").writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
    source.foreachBatch(lambda rows, _: batches.append(rows.count())).trigger(availableNow=True).start().awaitTermination()
    assert batches == [3]
