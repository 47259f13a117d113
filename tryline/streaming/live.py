"""The live jobs as streams: play-by-play facts, win probability with the
live odds table, and snapshot metrics.

Each builds a :class:`tryline.streaming.games.GameStream` whose result
functions are the batch jobs' own DataFrame functions, so a stream's final
tables equal the batch results over everything it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tryline.functions.ids import stable_id
from tryline.functions.text import file_stem, parse_start
from tryline.plans import timeline, winprob
from tryline.sources.documents import complete_json, decode, game_key, latest_by
from tryline.streaming.games import GameStream



def _odds_order():
    """Latest event in game order: greatest clock, wall time, then event id."""
    return [F.col("match_time_ms").desc(), F.col("time_of_day").desc(), F.col("event_id").desc()]


def _with_game(result: DataFrame, state: DataFrame, key) -> DataFrame:
    """Attach the raw game key (``_game``) to result rows keyed by ``game_id``."""
    games = state.select(key.alias("_game")).distinct().select("_game", stable_id("_game", "mlr").alias("game_id"))
    return result.join(games, "game_id")


def live_events_stream(
    spark: SparkSession, root: str, event_schema: StructType, buckets: int = 64, expire_after: str | None = "6 hours"
) -> GameStream:
    """Play-by-play facts (``live_events``) kept per game as events arrive.
    State keeps the earliest arrival of each event; a game without arrivals
    for ``expire_after`` is finished (see :class:`GameStream`)."""
    return GameStream(
        spark,
        root,
        event_schema,
        ["game_key", "event_id"],
        [F.col("received_at").asc(), F.col("arrival_id").asc()],
        F.col("game_key"),
        {"live_events": lambda s: _with_game(timeline.live_event_facts(s), s, F.col("game_key"))},
        buckets,
        "received_at",
        expire_after,
    )


def play_spells_stream(
    spark: SparkSession, root: str, event_schema: StructType, gap_ms: int = 30_000, buckets: int = 64, expire_after: str | None = "6 hours"
) -> GameStream:
    """Spells of play (``play_spells``). A late event can extend or join
    spells, so a game's rows are recomputed when one arrives."""
    return GameStream(
        spark, root, event_schema, ["game_key", "event_id"], [F.col("received_at").asc(), F.col("arrival_id").asc()], F.col("game_key"),
        {"play_spells": lambda s: timeline.play_spells(s, gap_ms).withColumn("_game", F.col("game_key"))},
        buckets, "received_at", expire_after,
    )


def arrival_gaps_stream(
    spark: SparkSession, root: str, event_schema: StructType, limit_seconds: int = 120, buckets: int = 64, expire_after: str | None = "6 hours"
) -> GameStream:
    """Gaps in each game's arrivals (``arrival_gaps``). State keeps one row per
    game and time of arrival, that with the greatest match minute; the feed's
    own time decides at reading which open gaps are silences
    (:func:`tryline.plans.timeline.silent_games`)."""
    return GameStream(
        spark, root, event_schema, ["game_key", "received_at"], [F.col("match_time").desc_nulls_last(), F.col("arrival_id").asc()], F.col("game_key"),
        {"arrival_gaps": lambda s: timeline.arrival_gaps(s, limit_seconds).withColumn("_game", F.col("game_key"))},
        buckets, "received_at", expire_after,
    )


def win_probability_stream(
    spark: SparkSession,
    root: str,
    event_schema: StructType,
    xp_weights: DataFrame,
    model_coefficients: DataFrame,
    sides: DataFrame,
    competition_id: str,
    sports_id: str,
    prior: float = winprob.DEFAULT_PRIOR,
    buckets: int = 64,
    expire_after: str | None = "6 hours",
) -> GameStream:
    """Per-event win probability (``win_probability``) and the latest
    probability per game (``live_odds``), updated as events arrive.

    A late event changes every later cumulative xP in its game, so the game's
    rows are recomputed and replaced. ``sides`` (home and away names per game
    key) and the model tables are small and fixed for the life of the stream.
    """

    def probabilities(state: DataFrame) -> DataFrame:
        model = winprob.LiveModel(
            state, xp_weights, model_coefficients, sides, competition_id, sports_id, prior
        )
        return model.probabilities()

    def per_event(state: DataFrame) -> DataFrame:
        return probabilities(state).select(
            F.col("game_key").alias("_game"), "game_key", "event_id",
            F.col("match_time").alias("game_time"), "home_prob", "away_prob",
        )

    def odds(state: DataFrame) -> DataFrame:
        p = probabilities(state).select(
            "game_key", "event_id", F.col("match_time").alias("game_time"), "home_prob", "away_prob",
            "match_time_ms", "time_of_day",
        )
        latest = latest_by(p, ["game_key"], _odds_order())
        names = sides.select("game_key", F.col("home_name").alias("team_name"), F.col("away_name").alias("opponent_name"))
        return latest.join(names, "game_key", "left").select(
            F.col("game_key").alias("_game"), "game_key", "game_time", "team_name", "opponent_name",
            "home_prob", "away_prob",
        )

    return GameStream(
        spark,
        root,
        event_schema,
        ["game_key", "event_id"],
        [F.col("received_at").asc(), F.col("arrival_id").asc()],
        F.col("game_key"),
        {"win_probability": per_event, "live_odds": odds},
        buckets,
        "received_at",
        expire_after,
    )


def snapshot_stream(
    spark: SparkSession, root: str, file_schema: StructType, buckets: int = 64, expire_after: str | None = "1 day"
) -> GameStream:
    """Cumulative team metrics (``snapshot_metrics``) from snapshot files as
    they land, and the current snapshot files that cannot be read
    (``quarantined_files``). State keeps the latest landing of each path."""
    key = game_key()

    def metrics(state: DataFrame) -> DataFrame:
        rows = timeline.snapshot_rows(decode(state, "mlr", "snapshot"))
        best = latest_by(rows, timeline.SNAPSHOT_KEY, timeline.snapshot_order()).select(*timeline.SNAPSHOT_COLUMNS)
        return _with_game(best, state, key)

    def unreadable(state: DataFrame) -> DataFrame:
        d = decode(state, "mlr", "snapshot")
        return d.filter(~F.col("valid")).select(
            F.col("game_key").alias("_game"), "path", "landed_at", F.lit("invalid_json").alias("reason")
        )

    return GameStream(
        spark,
        root,
        file_schema,
        ["path"],
        [F.col("landed_at").desc(), F.col("file_id").desc()],
        key,
        {"snapshot_metrics": metrics, "quarantined_files": unreadable},
        buckets,
        "landed_at",
        expire_after,
    )


def rejected_snapshot_stream(spark: SparkSession, root: str, file_schema: StructType, buckets: int = 64) -> GameStream:
    """Every landing of a snapshot file that cannot be loaded
    (``rejected_snapshots``), judged by itself: the body is not one complete
    JSON object, or the name lacks a game or a real date and time."""
    stem = file_stem("path")
    at = F.regexp_extract(stem, r"^[^_]+_(\d{4}-\d{2}-\d{2})[T_](\d{2}-\d{2}-\d{2})$", 1)
    clock = F.replace(F.regexp_extract(stem, r"[T_](\d{2}-\d{2}-\d{2})$", 1), F.lit("-"), F.lit(":"))
    named = (at != "") & parse_start(F.concat_ws(" ", at, clock)).isNotNull() & F.col("path").endswith(".json")
    reason = F.when(~complete_json("body"), "invalid_json").when(~F.coalesce(named, F.lit(False)), "invalid_name")

    def rejected(state: DataFrame) -> DataFrame:
        rows = state.select(F.col("file_id").cast("string").alias("_game"), "file_id", "path", "landed_at", reason.alias("reason"))
        return rows.where("reason IS NOT NULL")

    return GameStream(
        spark, root, file_schema, ["file_id"], [F.col("landed_at").desc()], F.col("file_id").cast("string"), {"rejected_snapshots": rejected}, buckets
    )


def snapshot_files(files: DataFrame) -> DataFrame:
    """The snapshot files of a (streaming) feed-file source."""
    return files.filter((F.col("provider") == "mlr") & (F.col("kind") == "snapshot"))
