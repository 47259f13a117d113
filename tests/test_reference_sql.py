"""Jobs against SQL that states what they return, run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tryline import jobs
from tryline.plans import fixtures, model, timeline

TABLES = ("feed_files", "feed_manifest", "status_map", "timeline_events", "game_odds")
SQL = {
    jobs.reconcile_live_scores: timeline.RECONCILE_LIVE_SCORES_SQL,
    jobs.match_games: model.MATCH_GAMES_SQL,
    jobs.latest_live_event: timeline.LATEST_LIVE_EVENT_SQL,
    jobs.live_event_facts: timeline.LIVE_EVENT_FACTS_SQL,
    jobs.snapshot_metrics: timeline.SNAPSHOT_METRICS_SQL,
    jobs.latest_game_odds: fixtures.LATEST_GAME_ODDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_job_returns_what_its_sql_states(spark, data_dir, folder, job):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    got = job(spark, root)
    want = con.execute(f"SELECT {', '.join(got.columns)} FROM ({SQL[job]})").fetchall()
    assert want
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
