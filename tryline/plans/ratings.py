"""Player power rankings from rating thresholds.

A threshold row gives, for a sport, action and position, five count
cut-offs and the points each earns. Every rostered player of a rated game is
paired with the threshold rows of the home team's sport and the player's
position; the player's count of the action in that game picks a tier, and
the tier points are summed per player and game. One plan: recent games ->
rating grid -> tier points -> sum, with the lookups broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.scoring import tier_points
from tryline.operators.profile import box_summary, histogram
from tryline.plans.model import MatchModel
from tryline.sources.documents import latest_by

THRESHOLD_COLUMNS = [
    "sport_id", "action_name", "position", "impact", "pr_0_10", "pr_10_25", "pr_25_50",
    "pr_50_90", "pr_90_100", "pr_1", "pr_2", "pr_3", "pr_4", "pr_5",
]
KNOWN_IMPACTS = ("Positive", "Negative")


def threshold_table(rating_thresholds: DataFrame) -> DataFrame:
    """One threshold row per (sport_id, action_name, position); the larger
    ``threshold_id`` wins a repeated key."""
    return latest_by(
        rating_thresholds, ["sport_id", "action_name", "position"], [F.col("threshold_id").desc()]
    ).select(*THRESHOLD_COLUMNS)


def recent_games(games: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Games with kickoff in [as_of - days, as_of], both ends included."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    return games.filter(F.col("kickoff_time").between(start, end))


def _rated_roster(model: MatchModel, games: DataFrame) -> DataFrame:
    """Roster rows of the given games with the home team's sport."""
    home_sport = model.team_rows().select(F.col("team_id").alias("home_team_id"), "sport_id")
    g = games.select("game_id", F.col("team_id").alias("home_team_id")).join(home_sport, "home_team_id", "left")
    # The semi-join goes below the rosters' windows: only these games are ranked.
    rosters = model.rosters().join(games.select("game_id"), "game_id", "left_semi")
    return rosters.join(g.select("game_id", "sport_id"), "game_id", "inner")


def _counts(model: MatchModel, games: DataFrame | None) -> DataFrame:
    """Per athlete and game of ``games`` (all without it) a map of the counts by action."""
    counts = F.map_from_entries(F.collect_list(F.struct("action", "action_count")))
    return model.player_counts(games).groupBy("game_id", "athlete_id").agg(counts.alias("counts"))


def rating_grid(model: MatchModel, rating_thresholds: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Each roster row with a position paired with every threshold row of its
    sport and position, with the athlete's count (0 when missing)."""
    model.prepare("games", "sides", "players", *(["player_stats"] if games is None else []))
    roster = _rated_roster(model, games if games is not None else model.games()).filter(F.col("position").isNotNull())
    # Counts come before the thresholds: one row per player is joined, not one per action.
    roster = roster.join(_counts(model, games), ["game_id", "athlete_id"], "left")
    grid = roster.join(threshold_table(rating_thresholds), ["sport_id", "position"], "inner")
    return grid.select(
        "game_id", "athlete_id", "team_id", "action_name", "impact",
        F.coalesce(F.col("counts")[F.col("action_name")], F.lit(0.0)).alias("n"),
        *THRESHOLD_COLUMNS[4:],
    )


def rating_points_with_rejects(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, rejected): tier points per grid row; rows whose impact is
    neither Positive nor Negative are rejected."""
    known = F.col("impact").isin(*KNOWN_IMPACTS)
    points = grid.filter(known).select(
        "game_id", "athlete_id", "team_id", "action_name", "n", tier_points("n", "impact").alias("points")
    )
    rejected = grid.filter(~known | F.col("impact").isNull()).select(
        "game_id", "athlete_id", "action_name", "impact", F.lit("unknown_impact").alias("reason")
    )
    return points, rejected


def rating_points(model: MatchModel, rating_thresholds: DataFrame, games: DataFrame | None = None) -> DataFrame:
    points, _ = rating_points_with_rejects(rating_grid(model, rating_thresholds, games))
    return points.select("game_id", "athlete_id", "action_name", "n", "points")


def power_rankings_for(model: MatchModel, rating_thresholds: DataFrame, games: DataFrame) -> DataFrame:
    """Every rostered player of ``games`` with the exact sum of tier points,
    truncated toward zero; a player without threshold rows gets 0. Points
    are summed as decimals so the result cannot depend on row order."""
    model.prepare("games", "sides", "players")
    roster = _rated_roster(model, games).select("athlete_id", "game_id").distinct()
    points, _ = rating_points_with_rejects(rating_grid(model, rating_thresholds, games))
    totals = points.groupBy("athlete_id", "game_id").agg(
        F.sum(F.col("points").cast("decimal(20,8)")).alias("total")
    )
    return roster.join(totals, ["athlete_id", "game_id"], "left").select(
        "athlete_id",
        "game_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("int").alias("updated_power_ranking"),
    )


def power_rankings(model: MatchModel, rating_thresholds: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Ratings of every rostered player in games kicked off in the look-back
    window ending at ``as_of``."""
    model.prepare("games", "sides", "players")
    return power_rankings_for(model, rating_thresholds, recent_games(model.games(), as_of, days))


def unknown_impacts(rating_thresholds: DataFrame) -> DataFrame:
    """Threshold rows whose impact is neither Positive nor Negative; they
    earn no points and are set aside with a reason."""
    return rating_thresholds.filter(~F.coalesce(F.col("impact").isin(*KNOWN_IMPACTS), F.lit(False))).select(
        "threshold_id", "sport_id", "action_name", "position", "impact", F.lit("unknown_impact").alias("reason")
    )


def rating_rejects(model: MatchModel, rating_thresholds: DataFrame) -> DataFrame:
    """Everything a rating run sets aside: threshold rows with an unknown
    impact and raw positions the position ontology does not know."""
    impacts = unknown_impacts(rating_thresholds).select(
        F.lit("rating_thresholds").alias("source"),
        F.col("threshold_id").cast("string").alias("item"),
        F.concat_ws("/", "sport_id", "action_name", "position", "impact").alias("detail"),
        "reason",
    )
    positions = unmapped_positions(model, model.frames.players).select(
        F.lit("roster").alias("source"),
        F.col("provider").alias("item"),
        F.col("raw_position").alias("detail"),
        F.lit("unknown_position").alias("reason"),
    )
    return impacts.unionByName(positions)


def nonzero_ratings(rankings: DataFrame) -> DataFrame:
    return rankings.filter(F.col("updated_power_ranking").isNotNull() & (F.col("updated_power_ranking") != 0))


def rating_box_summary(rankings: DataFrame) -> DataFrame:
    return box_summary(nonzero_ratings(rankings), "updated_power_ranking")


def rating_histogram(rankings: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(nonzero_ratings(rankings), "updated_power_ranking", bins)


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def rating_quantiles_approx(model: MatchModel, rankings: DataFrame, probs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of non-zero ratings per home-team sport, from
    a mergeable quantile sketch (rank error about n / ``accuracy``); n is exact."""
    home_sport = model.team_rows().select(F.col("team_id"), "sport_id")
    games = model.games().select("game_id", "team_id").join(home_sport, "team_id", "left")
    rated = nonzero_ratings(rankings).join(games.select("game_id", "sport_id"), "game_id", "inner")
    agg = rated.groupBy("sport_id").agg(
        F.percentile_approx(F.col("updated_power_ranking").cast("double"), list(probs), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("values").alias("value"))
    return agg.select("sport_id", "n", F.inline(pairs)).select("sport_id", "p", "value", "n")


def unmapped_positions(model: MatchModel, players: DataFrame) -> DataFrame:
    """Roster entries whose raw position label (mlr: shirt number text) the
    position ontology does not know, counted per provider and label."""
    players = players.filter(F.col("provider").isin("mlr", "urc", "pulse"))
    lookup = model.positions.select("provider", F.col("label").alias("position_label"))
    missing = players.join(lookup, ["provider", "position_label"], "left_anti")
    return missing.groupBy("provider", F.col("position_label").alias("raw_position")).agg(
        F.count(F.lit(1)).alias("players")
    )


def recent_games_sql(games_sql: str, as_of: str, days: int = 30) -> str:
    """Reference SQL (DuckDB) of ``recent_games`` over a SQL query of game rows."""
    return f"""
SELECT game_id, kickoff_time, team_id, opposition_team_id FROM ({games_sql})
WHERE kickoff_time BETWEEN TIMESTAMP '{as_of}' - INTERVAL {int(days)} DAY AND TIMESTAMP '{as_of}'
"""
