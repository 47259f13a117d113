"""Loads that go on from where the last one ended.

A load takes the files that landed since, finds the games they belong to and
reads all current files of those games, as a game may need files of both loads.
Only these games are decoded and stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.plans.feeds import PROVIDERS, MlrSettings
from tryline.plans.model import GAME_COLUMNS, MatchModel
from tryline.session import stage, temporary_runs
from tryline.sinks.store import KeyedStore
from tryline.sources.documents import game_key
from tryline.sources.tables import Catalog

PROGRESS = "feed_progress"
#: What a comparison of two states of the games says of each game.
INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"


def loaded_until(store: KeyedStore):
    """The latest landing that the stored tables know of, or None."""
    progress = store.read(PROGRESS)
    return progress.first()["landed_at"] if progress is not None else None


def load_landings(catalog: Catalog, store: KeyedStore, mlr: MlrSettings, until: str | None = None) -> None:
    """Bring the stored match model up to the files landed up to and including
    ``until`` (all without it). Games whose current files can't be loaded are
    set aside and keep what an earlier load stored. Without new files nothing
    is written."""
    files = catalog.feed_files.filter(F.col("kind") != "snapshot")
    if until is not None:
        files = files.filter(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    since = loaded_until(store)
    new = files if since is None else files.filter(F.col("landed_at") > F.lit(since))
    latest = new.agg(F.max("landed_at").alias("landed_at"))
    if latest.first()["landed_at"] is None:
        return
    with temporary_runs(catalog.spark):
        if since is not None:
            key = game_key().alias("changed_game")
            games = stage(new.select(F.col("provider").alias("changed_provider"), key).distinct(), "changed-games")
            same = (F.col("provider") == F.col("changed_provider")) & (game_key() == F.col("changed_game"))
            files = files.join(games, same, "left_semi")
        MatchModel(catalog.replaced("feed_files", files), PROVIDERS, mlr).write(store)
        store.write(PROGRESS, latest)


def changed_games(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Every game of ``after`` with ``change``: whether ``before`` lacks it,
    has other values, or has the same (null equals null)."""
    row = F.struct(*GAME_COLUMNS)
    if before is None:
        return after.withColumn("change", F.lit(INSERTED))
    old = before.select("game_id", row.alias("before"))
    change = F.when(F.col("before").isNull(), INSERTED).when(~row.eqNullSafe(F.col("before")), UPDATED).otherwise(UNCHANGED)
    return after.join(old, "game_id", "left").withColumn("change", change).drop("before")
