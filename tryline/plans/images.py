"""Team and player images: where each one is copied from and to, and the
URL columns written back to the teams and athletes tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.ids import stable_id
from tryline.operators.keyed import patch_column, update_matched
from tryline.plans.model import MatchModel

VARIANTS = (("default", "image_url"), ("dark", "on_dark_image_url"), ("light", "on_light_image_url"))


def image_asset_plan(model: MatchModel, base_url: str, prefix: str = "logos") -> DataFrame:
    """One row per team image (default, dark, light) of both sides of every
    game and per player image: the source URL, the target object key and its
    public URL. Without a source the target and URL are null."""
    sides = model.frames.sides.select(
        F.lit("team").alias("entity_kind"),
        F.col("provider").alias("data_source"),
        F.col("team_src").alias("source_id"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variant"), F.col(c).alias("source_url")) for v, c in VARIANTS])),
    )
    players = model.frames.players.select(
        F.lit("player").alias("entity_kind"),
        F.col("provider").alias("data_source"),
        F.col("player_src").alias("source_id"),
        F.lit("default").alias("variant"),
        F.col("image_url").alias("source_url"),
    )
    plan = sides.unionByName(players).filter(F.col("source_id").isNotNull()).distinct()
    entity_id = stable_id("source_id", F.col("data_source"))
    suffix = F.when(F.col("variant") == "default", F.lit("")).otherwise(F.concat(F.lit("_"), F.col("variant")))
    has_source = F.col("source_url").isNotNull() & (F.trim(F.col("source_url")) != "")
    key = F.when(has_source, F.concat(F.lit(prefix + "/"), entity_id, suffix, F.lit(".png")))
    return plan.select(
        "entity_kind",
        "data_source",
        entity_id.alias("entity_id"),
        "variant",
        F.when(has_source, F.col("source_url")).alias("source_url"),
        key.alias("target_key"),
        F.when(has_source, F.concat(F.lit(base_url.rstrip("/") + "/"), key)).alias("public_url"),
    )


def with_public_urls(teams: DataFrame, athletes: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Teams and athletes with the public URLs of their planned images. A
    team's column without a planned image becomes null; an athlete without
    one keeps the old value."""
    urls = plan.filter(F.col("entity_kind") == "team").groupBy(F.col("entity_id").alias("team_id")).agg(
        *[F.max(F.when(F.col("variant") == variant, F.col("public_url"))).alias(column) for variant, column in VARIANTS]
    )
    players = plan.filter(F.col("entity_kind") == "player").select(
        F.col("entity_id").alias("athlete_id"), F.col("public_url").alias("image_url")
    )
    return update_matched(teams, urls, ["team_id"]), patch_column(athletes, players, "athlete_id", "image_url")


def team_image_updates(model: MatchModel) -> DataFrame:
    """Per urc team: image URLs from its latest game by kickoff."""
    return model.team_rows().filter(F.col("data_source") == "urc").select(
        "team_id", "image_url", "on_dark_image_url"
    )


def update_team_images(model: MatchModel, target: DataFrame | None = None) -> DataFrame:
    """Set image URLs on teams that exist in ``target``, never inserting."""
    target = target if target is not None else model.team_rows().select("team_id", "image_url", "on_dark_image_url")
    return update_matched(target, team_image_updates(model), ["team_id"])


def athlete_image_updates(model: MatchModel) -> DataFrame:
    """urc players' image URLs by athlete id, newest game first."""
    p = model.player_rows().filter(F.col("provider") == "urc")
    return p.select("athlete_id", "image_url", "kickoff_time", "game_key", "team_pos", "player_pos")


def patch_athlete_images(model: MatchModel, target: DataFrame | None = None) -> DataFrame:
    """Patch athletes' image column from player image URLs; empty keys and
    values are skipped and other columns never change."""
    target = target if target is not None else model.athlete_rows().select("athlete_id", "image_url")
    order = [
        F.col("kickoff_time").desc_nulls_last(), F.col("game_key").desc(),
        F.col("team_pos").desc(), F.col("player_pos").desc(),
    ]
    return patch_column(target, athlete_image_updates(model), "athlete_id", "image_url", order)
