"""How often large rows are moved between tasks."""

from __future__ import annotations

import json

import pytest

from tryline.plans import quality, ratings, strength
from tryline.plans.feeds import normalise
from tryline.plans.model import MatchModel
from tryline.sources.documents import FILE_COLUMNS, FeedDocuments
from tryline.sources.tables import Catalog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return MatchModel(Catalog(spark, sf_small)).prepare("games", "sides", "players", "player_stats")


def test_frames_do_not_move_documents_again(spark):
    # A game made up for the test.
    results = {"homeTeamId": "a", "awayTeamId": "b", "teams": [{"teamId": "a", "score": "3"}, {"teamId": "b", "score": "0"}]}
    report = {"teams": [{"teamId": "a", "metrics": [{"name": "Tries", "value": "1"}]}]}
    rows = [
        (f"mlr/2024/g/{kind}.json", n, "mlr", kind, f"2024-01-0{n}", json.dumps(doc))
        for n, (kind, doc) in enumerate([("results", results), ("match_report", report)], 1)
    ]
    files = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'file_id' else 'string'}" for c in FILE_COLUMNS))
    frames = normalise(FeedDocuments(files), None, ("mlr",))
    assert [r["team_score"] for r in frames.games.collect()] == [3]
    assert [r["raw"] for r in frames.team_stats.collect()] == ["Tries"]
    for name in ("games", "sides", "team_stats", "players", "player_stats"):
        assert "Exchange" not in plan(getattr(frames, name)), name
    # Ids are worked out before a player's stats become rows.
    per_stat, generate, per_player = plan(frames.player_stats).partition("Generate posexplode(stats")
    assert generate and "sha1" in per_player and "sha1" not in per_stat


def test_game_rows_are_moved_by_game(model):
    for rows in (model.player_actions(), model.roster_rows(), model.team_action_rows()):
        assert "hashpartitioning(game_id" in plan(rows) and "REPARTITION_BY_COL" in plan(rows)


def test_rating_joins_one_row_per_player(model):
    grid = ratings.rating_grid(model, model.catalog.rating_thresholds)
    joins = [line for line in plan(grid).splitlines() if "Join" in line]
    assert not [line for line in joins if "athlete_id" in line and "action" in line]


def test_ratings_move_counts_once(model):
    """Counts lie by player and game when they are put together for the join."""
    grid = plan(ratings.rating_grid(model, model.catalog.rating_thresholds))
    joined = [line for line in grid.splitlines() if "hashpartitioning(game_id" in line and "athlete_id" in line]
    assert sum("REPARTITION_BY_COL" in line for line in joined) == 1
    assert sum("ENSURE_REQUIREMENTS" in line for line in joined) <= 1  # the roster


def test_ratings_of_recent_games_leave_other_stats(spark, sf_small):
    model = MatchModel(Catalog(spark, sf_small))
    thresholds = model.catalog.rating_thresholds
    kickoffs = [r[0] for r in model.games().filter("kickoff_time IS NOT NULL").select("kickoff_time").orderBy("kickoff_time").collect()]
    as_of = str(kickoffs[len(kickoffs) // 2])
    recent = ratings.power_rankings(model, thresholds, as_of, 30)
    rated = {(r[0], r[1]): r[2] for r in recent.collect()}
    assert "player_stats" not in model.frames._staged
    games = {game for _, game in rated}
    everything = ratings.power_rankings_for(model.prepare("player_stats"), thresholds, model.games())
    assert rated and rated == {(r[0], r[1]): r[2] for r in everything.collect() if r[1] in games}


def test_rating_steps_broadcast_no_ratings(spark):
    values = ", ".join(f"{c}_{s} double" for c in "xrpq" for s in strength.SYSTEMS)
    state = spark.createDataFrame([], f"`group` string, team string, met bigint, games bigint, surplus double, {values}")
    pairs = spark.createDataFrame([], "`group` string, team string, other string, times bigint")
    assert "Broadcast" not in plan(strength._applied(state, pairs))


def test_rating_steps_move_numbers(spark, monkeypatch):
    """Every step moves all pairs of teams, so these hold no ids as text."""
    staged, stage = {}, strength.stage
    monkeypatch.setattr(strength, "stage", lambda df, name: staged.setdefault(name, stage(df, name)) if name == "pairs" else stage(df, name))
    results = spark.createDataFrame([("one league", "a", "b", 7.0), ("one league", "b", "c", 1.0)], "`group` string, home string, away string, margin double")
    assert {row["team"] for row in strength.team_ratings(results).collect()} == {"a", "b", "c"}
    assert {kind for _, kind in staged["pairs"].dtypes} == {"bigint"}


def test_profiles_share_staged_tables(model):
    for name, table in quality.staged_tables(model).items():
        assert "Exchange" not in plan(table), name
