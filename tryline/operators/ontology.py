"""Lookups from the wide ontology tables: action names, positions, statuses.

The lookup tables are fixed in size whatever the data volume; Spark sees
their on-disk size and broadcasts them under ``autoBroadcastJoinThreshold``
without a hint, falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.sources.documents import latest_by

ACTION_COLUMNS = ("mlr", "urc", "sage", "pulse")

# Position label column of each provider in the position ontology.
POSITION_COLUMNS = {"mlr": "mlr", "urc": "urc_position", "pulse": "pulse_sevens"}


def _filled(c: str):
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def provider_ontology(action_ontology: DataFrame, provider: str, kind: str | None = None) -> DataFrame:
    """One provider's raw-to-canonical mapping: one row per distinct raw name
    (exact text). Blank raw cells and blank canonical actions are no mapping;
    a raw name listed twice uses the row with the larger ``ontology_id``.
    ``kind`` optionally keeps one ontology type (``player``, ``team``, ``pbp``)."""
    rows = action_ontology.select("ontology_id", "action", "type", F.col(provider).alias("raw"))
    rows = rows.filter(_filled("raw") & _filled("action"))
    if kind is not None:
        rows = rows.filter(F.col("type") == kind)
    return latest_by(rows, ["raw"], [F.col("ontology_id").desc()]).select("raw", "action", "type")


def action_lookup(action_ontology: DataFrame, providers=ACTION_COLUMNS) -> DataFrame:
    """Every provider's mapping at once: (provider, raw, action, type)."""
    frames = [
        provider_ontology(action_ontology, p).select(F.lit(p).alias("provider"), "raw", "action", "type")
        for p in providers
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def map_actions(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace raw action names by canonical ones; unmapped rows are dropped."""
    return df.join(lookup.select("provider", "raw", "action"), ["provider", "raw"], "inner")


def known_actions(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose raw name is mapped, under the raw name."""
    return df.join(lookup.select("provider", "raw"), ["provider", "raw"], "left_semi")


def unmapped_actions(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows whose raw name has no mapping."""
    return df.join(lookup.select("provider", "raw"), ["provider", "raw"], "left_anti")


def position_lookup(position_ontology: DataFrame) -> DataFrame:
    """(provider, label, position, position_group): for each provider's label
    column, the first row by ``position_row`` that carries the label."""
    frames = [
        position_ontology.filter(F.col(column).isNotNull()).select(
            F.lit(provider).alias("provider"),
            F.col(column).alias("label"),
            "position",
            "position_group",
            "position_row",
        )
        for provider, column in POSITION_COLUMNS.items()
    ]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return latest_by(rows, ["provider", "label"], [F.col("position_row").asc()]).drop("position_row")


def map_positions(players: DataFrame, positions: DataFrame, label_col: str = "position_label") -> DataFrame:
    """Add canonical ``position`` and ``position_group`` (null on a miss)."""
    lk = positions.select(
        "provider",
        F.col("label").alias(label_col),
        F.col("position").alias("_position"),
        F.col("position_group").alias("_position_group"),
    )
    return players.join(lk, ["provider", label_col], "left")


def map_status(df: DataFrame, status_map: DataFrame, raw_col: str = "raw_status") -> DataFrame:
    """Add canonical ``status`` and ``abbreviation`` for an exact raw status;
    both null when unknown."""
    lk = latest_by(status_map, ["provider_status"], [F.col("status").desc(), F.col("abbreviation").desc()])
    lk = lk.select(F.col("provider_status").alias(raw_col), "status", "abbreviation")
    return df.join(lk, raw_col, "left")


def provider_ontology_sql(provider: str) -> str:
    """Reference SQL (DuckDB) of ``provider_ontology`` over ``action_ontology``."""
    return f"""
SELECT {provider} AS raw, action, type FROM action_ontology
WHERE {provider} IS NOT NULL AND trim({provider}) <> '' AND action IS NOT NULL AND trim(action) <> ''
QUALIFY row_number() OVER (PARTITION BY {provider} ORDER BY ontology_id DESC) = 1
"""
