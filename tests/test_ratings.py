"""Power rankings against a plain Python rating of the same model tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tryline.plans import ratings
from tryline.plans.model import MatchModel
from tryline.settings import DEFAULT
from tryline.sources.tables import Catalog

CUTS = ["pr_0_10", "pr_10_25", "pr_25_50", "pr_50_90", "pr_90_100"]
POINTS = ["pr_1", "pr_2", "pr_3", "pr_4", "pr_5"]


def _tier(n, impact, row):
    order = [4, 3, 2, 1, 0] if impact == "Positive" else [0, 1, 2, 3, 4]
    for i in order:
        if row[CUTS[i]] is not None and n >= row[CUTS[i]]:
            return row[POINTS[i]]
    return row["pr_1"] if impact == "Positive" else row["pr_5"]


def test_power_rankings_against_python(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "sf0.01"))
    model = MatchModel(cat, ("mlr", "urc", "sage", "pulse"), DEFAULT.mlr)
    # All games: a wide window keeps every game in the check.
    games = ratings.recent_games(model.games(), "2030-01-01 00:00:00", 20000)
    got = {(r["athlete_id"], r["game_id"]): r["updated_power_ranking"]
           for r in ratings.power_rankings_for(model, cat.rating_thresholds, games).collect()}

    home_sport = {r["team_id"]: r["sport_id"] for r in model.team_rows().select("team_id", "sport_id").collect()}
    game_sport = {r["game_id"]: home_sport.get(r["team_id"]) for r in games.select("game_id", "team_id").collect()}
    thresholds = {}
    for r in cat.rating_thresholds.collect():
        k = (r["sport_id"], r["action_name"], r["position"])
        if k not in thresholds or r["threshold_id"] > thresholds[k]["threshold_id"]:
            thresholds[k] = r
    by_sport_position = defaultdict(list)
    for (sport, _, position), r in thresholds.items():
        by_sport_position[(sport, position)].append(r)
    counts = {}
    for r in model.player_actions().select("game_id", "athlete_id", "team_id", "action", "action_count").collect():
        k = (r["game_id"], r["athlete_id"], r["action"])
        if k not in counts or r["team_id"] < counts[k][0]:
            counts[k] = (r["team_id"], r["action_count"])
    want = {}
    for r in model.rosters().filter(F.col("game_id").isin(list(game_sport))).collect():
        key = (r["athlete_id"], r["game_id"])
        total = want.get(key, Decimal(0))
        if r["position"] is not None:
            for t in by_sport_position.get((game_sport[r["game_id"]], r["position"]), []):
                if t["impact"] not in ("Positive", "Negative"):
                    continue
                n = counts.get((r["game_id"], r["athlete_id"], t["action_name"]), (None, None))[1]
                n = 0.0 if n is None else n
                total += Decimal(repr(_tier(n, t["impact"], t)))
        want[key] = total
    want = {k: int(math.trunc(v)) for k, v in want.items()}
    assert got == want
