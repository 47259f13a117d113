"""Reference tables the models read: rating thresholds, xP weights and
win-probability coefficients, stored keyed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.plans.ratings import threshold_table
from tryline.sinks.store import KeyedStore
from tryline.sources.coefficients import model_coefficient_vectors
from tryline.sources.tables import Catalog


def xp_ratings(xp_weights: DataFrame) -> DataFrame:
    """xP weight per (sports_id, action); repeated rows are copies."""
    return xp_weights.select("sports_id", "action", F.col("xp_rating")).dropDuplicates(["sports_id", "action"])


def load_reference_tables(catalog: Catalog, store: KeyedStore | None = None) -> DataFrame:
    """Store thresholds, xP weights and coefficient vectors keyed, and return
    the threshold table."""
    thresholds = threshold_table(catalog.rating_thresholds)
    if store is None:
        return thresholds
    store.upsert("xp_ratings", xp_ratings(catalog.xp_weights), ["sports_id", "action"])
    store.upsert(
        "in_game_model_coefficients",
        model_coefficient_vectors(catalog.model_coefficients),
        ["sport_id", "competition_id", "coefficient"],
    )
    return store.upsert("power_ranking_coefficients", thresholds, ["sport_id", "action_name", "position"])


# SQL of the returned threshold table over ``rating_thresholds``.
THRESHOLD_TABLE_SQL = """
SELECT sport_id, action_name, position, impact, pr_0_10, pr_10_25, pr_25_50, pr_50_90, pr_90_100,
       pr_1, pr_2, pr_3, pr_4, pr_5
FROM rating_thresholds
QUALIFY row_number() OVER (PARTITION BY sport_id, action_name, position ORDER BY threshold_id DESC) = 1
"""
