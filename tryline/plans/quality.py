"""Data-quality reports over the raw tables and the loaded model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.operators.keyed import latest_by_key
from tryline.operators.profile import column_profile, coverage_share, duplicate_counts, null_percentages
from tryline.plans.model import TABLE_KEYS, MatchModel
from tryline.session import run_concurrently, stage

PROFILE_COLUMNS = ["table_name", "column_name", "datatype", "is_key", "null_pct", "repeats"]


def model_tables(model: MatchModel) -> dict[str, DataFrame]:
    """The loaded model's tables by name. All but those that providers share
    (sports and competitions) have a ``data_source`` column."""
    games = model.game_rows().select(
        "game_id", "team_id", "opposition_team_id", "team_score", "opposition_score", "venue",
        "kickoff_time", "competition_name", "league_id", "round", "game_status",
        F.col("provider").alias("data_source"),
    )
    tables = {
        "organizations": model.organizations(),
        "sports": model.sports(),
        "competitions": model.competitions(),
        "seasons": model.seasons(),
        "leagues": model.league_table(),
        "teams": model.team_rows(),
        "games_seasons": games,
        "team_actions": model.team_action_rows(),
        "athletes": model.athlete_rows(),
        "teams_athletes": model.membership_rows(),
        "game_roster": model.roster_rows(),
        "sports_action": model.player_actions(),
    }
    if "mlr" in model.providers:
        key = TABLE_KEYS["sports_action_pbp"]
        tables["sports_action_pbp"] = latest_by_key(model.play_by_play_rows(), key)
    return tables


def staged_tables(model: MatchModel) -> dict[str, DataFrame]:
    """``model_tables``, each written once for all profiles that read it."""
    model.prepare("games", "sides", "team_stats", "players", "player_stats")
    tables = model_tables(model)
    return dict(zip(tables, run_concurrently([lambda n=n, df=df: stage(df, f"profiled-{n}") for n, df in tables.items()])))


def table_profiles(
    model: MatchModel, keys: dict[str, list[str]] | None = None, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Per table and column: type, declared-key flag, null percentage and
    repeat count, over every provider together. ``tables`` are those of the
    model if they are already staged."""
    keys = keys or TABLE_KEYS
    out = None
    for name, df in (tables or model_tables(model)).items():
        prof = column_profile(df, keys.get(name, [])).select(F.lit(name).alias("table_name"), "*")
        out = prof if out is None else out.unionByName(prof)
    return out.select(*PROFILE_COLUMNS)


def provider_profiles(
    model: MatchModel, keys: dict[str, list[str]] | None = None, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The same profile per table and provider, as saved in the reports.
    Tables without a provider are reported under ``shared``."""
    keys = keys or TABLE_KEYS
    out = None
    for name, df in (tables or model_tables(model)).items():
        if "data_source" not in df.columns:
            df = df.withColumn("data_source", F.lit("shared"))
        prof = column_profile(df, keys.get(name, []), by="data_source").select(F.lit(name).alias("table_name"), "*")
        out = prof if out is None else out.unionByName(prof)
    return out


def write_reports(profiles: DataFrame, path: str) -> None:
    """One headed CSV report per table and provider."""
    (
        profiles.select(
            "table_name", "column_name", "data_source", "datatype", "is_key", "null_pct", "repeats",
            # Spark names are case-insensitive, so the folder columns need
            # names of their own.
            F.col("table_name").alias("report_table"),
            F.col("data_source").alias("report_provider"),
        )
        .repartition("report_table", "report_provider")
        .write.partitionBy("report_table", "report_provider")
        .mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def column_profiles(df: DataFrame) -> DataFrame:
    return null_percentages(df)


def column_duplicates(df: DataFrame) -> DataFrame:
    return duplicate_counts(df)


def image_coverage(model: MatchModel) -> DataFrame:
    """Per provider: athletes, athletes with a non-empty image URL, share."""
    a = model.athlete_rows()
    flag = F.col("image_url").isNotNull() & (F.trim(F.col("image_url")) != "")
    return coverage_share(a, "data_source", "athlete_id", flag)


def distinct_athletes_approx(model: MatchModel, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct source players per provider and season year from
    roster entries, with a HyperLogLog++ sketch (relative error ``rsd``)."""
    p = model.document_frames.players.filter(F.col("player_src").isNotNull())
    return p.groupBy(F.col("provider"), F.year("season_start").alias("year")).agg(
        F.approx_count_distinct("player_src", rsd).alias("athletes")
    )


# SQL of ``column_duplicates`` for the endpoint manifest (a table named
# ``feed_manifest``): rows minus distinct values per column, null counted as
# one value.
_MANIFEST_COLUMNS = [
    "entry_id", "provider", "game_key", "prefix", "data_source", "competition_id", "competition_name",
    "league_name", "organization_id", "organization_name", "season_start", "season_end", "sport_id",
    "sport_name", "game_start_date", "league_start", "league_end", "source_season_id", "source_league_id",
]
FEED_MANIFEST_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) - count(DISTINCT {c}) - CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS repeats, "
    f"count(*) - count(DISTINCT {c}) - CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END > 0 AS has_repeats "
    f"FROM feed_manifest"
    for c in _MANIFEST_COLUMNS
)
