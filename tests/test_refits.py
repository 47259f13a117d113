"""Refitted models against numpy and pandas over landed tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tryline import jobs
from tryline.plans import refits, timeline
from tryline.plans.ratings import rating_grid
from tryline.sinks.store import KeyedStore
from tryline.sources.tables import Catalog


@pytest.fixture(scope="module")
def landed(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rating_cut_offs(spark, landed):
    cat = Catalog(spark, landed)
    model = jobs._model(spark, landed)
    got = refits.rating_cut_offs(model, cat.rating_thresholds).toPandas().set_index(refits.THRESHOLD_KEY)
    # The grid has no key columns of its own, so a marker takes a cut-off's place.
    keys = cat.rating_thresholds.selectExpr("*", "CAST(threshold_id AS DOUBLE) AS marker").drop("pr_0_10").withColumnRenamed("marker", "pr_0_10")
    grid = rating_grid(model, keys).toPandas()
    names = keys.toPandas().set_index("pr_0_10")
    checked = 0
    for marker, own in grid.groupby("pr_0_10"):
        row = names.loc[marker]
        if row.impact not in refits.CUT_OFFS:
            continue
        found = got.loc[tuple(row[k] for k in refits.THRESHOLD_KEY)]
        assert found.n_rows == len(own)
        for name, share in refits.CUT_OFFS[row.impact].items():
            assert abs(found[name] - np.percentile(own.n, 100 * share)) < 1e-9
        checked += 1
    assert checked == len(got) > 0


def test_action_values(spark, landed):
    cat = Catalog(spark, landed)
    got = {r["action"]: (r["events"], r["xp_rating"]) for r in refits.action_values(cat).collect()}
    events = timeline.unique_events(cat.timeline_events).selectExpr(
        "game_key", "event_id", "match_time_ms", "time_of_day", "home_team_score - away_team_score AS diff", "team.teamId AS team",
        "replace(name, ' ', '') || CASE WHEN name = 'Tackler Entry' THEN coalesce(map_values(options)[0], '') ELSE '' END AS label",
    ).toPandas()
    sides = timeline.results_sides(cat).toPandas().set_index("game_key")
    values: dict[str, list[float]] = {}
    for game, own in events.sort_values(["match_time_ms", "time_of_day", "event_id"]).groupby("game_key"):
        if game not in sides.index:
            continue
        changes = np.diff(own["diff"].to_numpy(), prepend=0)
        coming = 0
        for change, team, label in reversed(list(zip(changes, own.team, own.label))):
            coming = change or coming
            if team in (sides.home_team_id[game], sides.away_team_id[game]) and team:
                values.setdefault(label, []).append(coming if team == sides.home_team_id[game] else -coming)
    assert got.keys() == values.keys()
    assert all(n == len(values[a]) and abs(x - np.mean(values[a])) < 1e-9 for a, (n, x) in got.items())


def test_stored_tables_keep_other_columns(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    store.upsert("t", spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 6.0)], "k string, cut double, points double"), ["k"])
    got = store.upsert("t", spark.createDataFrame([("a", 9.0)], "k string, cut double"), ["k"])
    assert sorted(map(tuple, got.select("k", "cut", "points").collect())) == [("a", 9.0, 5.0), ("b", 2.0, 6.0)]
