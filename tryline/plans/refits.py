"""Refit what the models read from the data itself: the win-probability
coefficients, the xP weights and the rating cut-offs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.splines import GRID_STEP, basis_grid
from tryline.functions.text import action_label
from tryline.operators.ontology import map_status
from tryline.plans.model import MatchModel
from tryline.plans.ratings import _rated_roster, threshold_table
from tryline.plans.seasons import FINISHED
from tryline.plans.timeline import EVENT_ORDER, results_sides, unique_events
from tryline.plans.winprob import cumulative_xp, event_xp
from tryline.sources.tables import Catalog

FITTED = "competition_name string, coefficient string, i int, value double"
#: Grid minutes at which a model needs events.
NEEDED_MINUTES = frozenset(range(5, 80, 5))
THRESHOLD_KEY = ["sport_id", "action_name", "position"]
#: The percentile that each cut-off of an action is, by whether high counts are good.
CUT_OFFS = {
    "Positive": {"pr_0_10": 0.0, "pr_10_25": 0.1, "pr_25_50": 0.25, "pr_50_90": 0.5, "pr_90_100": 0.9},
    "Negative": {"pr_0_10": 0.9, "pr_10_25": 0.75, "pr_25_50": 0.5, "pr_50_90": 0.1, "pr_90_100": 0.0},
}


# ------------------------------------------------------------------ win probability


def finished_results(catalog: Catalog) -> DataFrame:
    """Sides and final scores of mlr games that are over."""
    done = map_status(results_sides(catalog), catalog.status_map)
    return done.filter((F.col("status") == FINISHED) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def _moments(states: DataFrame) -> DataFrame:
    """All that the fits need of a competition's events: sums for each model
    and grid minute, since events of one grid minute share their basis."""
    t, x, d = F.col("match_time"), F.col("cum_xp_diff"), F.col("score_diff").cast("double")
    left = F.col("final_diff") - d
    by_outcome = states.filter("final_diff != 0").select(
        "competition_name", "minute", F.when(F.col("final_diff") > 0, "win").otherwise("loss").alias("model"), (1 / t).alias("w"), x.alias("x"), d.alias("d")
    )
    joint = states.select("competition_name", "minute", F.lit("joint").alias("model"), (1 / (80 - t)).alias("w"), F.lit(0.0).alias("x"), (-left).alias("d"))
    w, x, d = F.col("w"), F.col("x"), F.col("d")
    sums = {"w": w, "wx": w * x, "wd": w * d, "wxx": w * x * x, "wdd": w * d * d, "wxd": w * x * d}
    return by_outcome.union(joint).groupBy("competition_name", "model", "minute").agg(F.count("*").alias("n"), *(F.sum(c).alias(k) for k, c in sums.items()))


def _solved(moments: pa.Table) -> pa.Table:
    """One competition's coefficients by weighted least squares."""
    rows: list[tuple[str, int, float]] = []
    models = np.array(moments["model"].to_pylist(), object)
    for model in ("win", "loss", "joint"):
        own = moments.filter(pa.array(models == model))
        if not NEEDED_MINUTES <= set(own["minute"].to_pylist()):
            continue
        m = {c: own[c].to_numpy().astype(float) for c in own.column_names if c not in ("competition_name", "model")}
        basis, total = np.array(basis_grid())[(m["minute"] // GRID_STEP).astype(int)], m["n"].sum()

        def fit(first: str) -> tuple[np.ndarray, np.ndarray]:
            root = np.sqrt(m["w"])
            found = np.linalg.lstsq(basis * root[:, None], m[first] / root, rcond=None)[0]
            return found, basis @ found

        def rest(both: str, left: str, right: str, mean_l: np.ndarray, mean_r: np.ndarray) -> float:
            return float((m[both] - mean_r * m[left] - mean_l * m[right] + mean_l * mean_r * m["w"]).sum() / total)

        c, mean_d = fit("wd")
        sigma_d = np.sqrt(rest("wdd", "wd", "wd", mean_d, mean_d))
        vectors, scalars = {f"c_{model}": c}, {f"sigmad_{model}": sigma_d}
        if model != "joint":
            a, mean_x = fit("wx")
            sigma_x = np.sqrt(rest("wxx", "wx", "wx", mean_x, mean_x))
            vectors[f"a_{model}"] = a
            covariance = rest("wxd", "wx", "wd", mean_x, mean_d)
            scalars |= {f"sigmax_{model}": sigma_x, f"rho_{model}": covariance / (sigma_x * sigma_d) if sigma_x * sigma_d else 0.0}
        rows += [(name, k, float(v)) for name, vector in vectors.items() for k, v in enumerate(vector, 1)]
        rows += [(name, 1, float(v)) for name, v in scalars.items()]
    names, places, values = zip(*rows) if rows else ((), (), ())
    competition = [moments["competition_name"][0].as_py()] * len(rows)
    return pa.table([pa.array(competition, pa.string()), pa.array(names, pa.string()), pa.array(places, pa.int32()), pa.array(values, pa.float64())], ["competition_name", "coefficient", "i", "value"])


def fit_win_probability(catalog: Catalog, sports_id: str) -> DataFrame:
    """Coefficients of each competition's win-probability model from its
    finished games, one row per number. A model without events around each
    five-minute mark from 5 to 75 has no rows."""
    games = finished_results(catalog).filter("competition_name IS NOT NULL")
    xp = event_xp(unique_events(catalog.timeline_events), catalog.xp_weights, games, sports_id)
    final = games.select("game_key", "competition_name", (F.col("home_score") - F.col("away_score")).alias("final_diff"))
    states = cumulative_xp(xp).join(final, "game_key").filter("match_time > 0 AND match_time < 80")
    minute = F.bround(F.col("match_time") / GRID_STEP, 0).cast("int") * GRID_STEP
    return _moments(states.withColumn("minute", minute)).groupBy("competition_name").applyInArrow(_solved, FITTED)


def coefficient_lines(fitted: DataFrame) -> DataFrame:
    """The rows of each competition's coefficient file: a name and its number,
    or its numbers in brackets."""
    numbers = F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda v: v["value"].cast("string"))
    rows = fitted.groupBy("competition_name", "coefficient").agg(numbers.alias("numbers"))
    bracketed = F.concat(F.lit("["), F.array_join("numbers", " "), F.lit("]"))
    text = F.when(F.size("numbers") > 1, bracketed).otherwise(F.get("numbers", F.lit(0)))
    return rows.select("competition_name", "coefficient", text.alias("values_text"))


# ------------------------------------------------------------------ xP weights


def action_values(catalog: Catalog) -> DataFrame:
    """What each live action is worth: the mean of the next change of the
    score difference, seen from the side that acted (0 if none follows)."""
    order = Window.partitionBy("game_key").orderBy(*EVENT_ORDER)
    diff = F.col("home_team_score") - F.col("away_team_score")
    events = unique_events(catalog.timeline_events).withColumn("diff", diff)
    change = F.col("diff") - F.coalesce(F.lag("diff").over(order), F.lit(0))
    events = events.withColumn("change", F.nullif(change, F.lit(0)))
    following = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    events = events.withColumn("next", F.coalesce(F.first("change", ignorenulls=True).over(following), F.lit(0)))
    sides = results_sides(catalog).select("game_key", "home_team_id", "away_team_id")
    acting = F.when(F.col("team.teamId") == F.col("home_team_id"), F.col("next")).when(F.col("team.teamId") == F.col("away_team_id"), -F.col("next"))
    valued = events.join(sides, "game_key").select(action_label("name", "options").alias("action"), acting.alias("value")).filter("value IS NOT NULL")
    return valued.groupBy("action").agg(F.count("*").alias("events"), F.avg("value").alias("xp_rating"))


# ------------------------------------------------------------------ rating cut-offs


def rating_cut_offs(model: MatchModel, rating_thresholds: DataFrame) -> DataFrame:
    """Cut-offs of every rated action and position from the counts of all
    rostered players so far.

    Most players have none of most actions. Those zeros are only counted,
    never written out: a key's values are the known counts with their
    frequencies and, for the rest of the roster, zero.
    """
    model.prepare("games", "sides", "players", "player_stats")
    games = model.games()
    roster = _rated_roster(model, games).filter("position IS NOT NULL").select("game_id", "athlete_id", "sport_id", "position")
    keys = threshold_table(rating_thresholds).filter(F.col("impact").isin(*CUT_OFFS)).select(*THRESHOLD_KEY, "impact")
    listed = roster.groupBy("sport_id", "position").agg(F.count("*").alias("n_rows"))
    counts = model.player_counts().filter("action_count IS NOT NULL").withColumnsRenamed({"action": "action_name", "action_count": "n"})
    known = roster.join(counts, ["game_id", "athlete_id"])
    known = known.groupBy(*THRESHOLD_KEY, "n").agg(F.count("*").alias("times"))
    seen = known.groupBy(*THRESHOLD_KEY).agg(F.sum("times").alias("seen"))
    keys = keys.join(listed, ["sport_id", "position"])
    zeros = keys.join(seen, THRESHOLD_KEY, "left").select(*THRESHOLD_KEY, F.lit(0.0).alias("n"), (F.col("n_rows") - F.coalesce("seen", F.lit(0))).alias("times"))
    values = known.select(*zeros.columns).union(zeros.filter("times > 0"))
    shares = sorted({p for own in CUT_OFFS.values() for p in own.values()})
    cuts = values.groupBy(*THRESHOLD_KEY).agg(F.percentile("n", F.array(*map(F.lit, shares)), F.col("times")).alias("cuts"))

    def cut(name: str):
        good, bad = (F.get("cuts", F.lit(shares.index(CUT_OFFS[impact][name]))) for impact in ("Positive", "Negative"))
        return F.when(F.col("impact") == "Positive", good).otherwise(bad).alias(name)

    return keys.join(cuts, THRESHOLD_KEY).select(*THRESHOLD_KEY, "impact", "n_rows", *map(cut, CUT_OFFS["Positive"]))
