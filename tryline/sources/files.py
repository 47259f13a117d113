"""Readers for data landed as files rather than tables.

Providers land whole JSON documents, headed CSV lookups and YAML manifests in
object storage. These readers turn such folders into the same DataFrames the
jobs take from tables: a folder of feed documents becomes the ``feed_files``
shape, so every job runs unchanged on a landing zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_KINDS = {
    "mlr": r"(results|match_report|live_match_timeline|match_timeline)$",
    "sage": r"_(team_stats|player_stats)$",
}


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Whole-file JSON documents under ``path`` decoded with a declared
    schema, one row per file, with the file's path. A top-level ``data``
    envelope is unwrapped (``schema`` describes what is inside it)."""
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )
    enveloped = F.from_json("body", f"data struct<{schema}>")
    plain = F.from_json("body", schema)
    has_envelope = F.coalesce(F.array_contains(F.expr("json_object_keys(body)"), "data"), F.lit(False))
    return raw.select("path", F.when(has_envelope, enveloped["data"]).otherwise(plain).alias("doc"))


def read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed CSV lookup with a declared schema; blank cells become null."""
    df = spark.read.option("header", "true").option("multiLine", "true").schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.trim(F.col(f.name)) == "", None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def feed_files_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON files under ``root`` in the ``feed_files`` shape: the path
    relative to ``root`` (``<provider>/...``), provider, kind, landing time
    (the file's modification time), a landing id and the whole text."""
    base = root.rstrip("/") + "/"
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(
        root, wholetext=True
    ).select(
        F.col("_metadata.file_path").alias("full_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    # The file source reports qualified paths (``file:/...``, ``s3a://...``);
    # the landing path is whatever follows the root folder.
    root_path = "/" + base.split("://")[-1].lstrip("/") if "://" in base else base
    rel = F.expr(f"substring(full_path, locate('{root_path}', full_path) + {len(root_path)})")
    provider = F.substring_index(rel, "/", 1)
    stem = F.regexp_replace(F.substring_index(rel, "/", -1), r"\.json$", "")
    kind = (
        F.when((provider == "mlr") & rel.startswith("mlr/snapshots/"), F.lit("snapshot"))
        .when(provider == "mlr", F.regexp_extract(stem, FEED_KINDS["mlr"], 1))
        .when(provider == "sage", F.regexp_extract(stem, FEED_KINDS["sage"], 1))
        .otherwise(F.lit("match"))
    )
    return files.select(
        F.xxhash64(rel, "landed_at").alias("file_id"), rel.alias("path"), provider.alias("provider"),
        kind.alias("kind"), F.col("landed_at").cast("timestamp").alias("landed_at"), "body",
    )


def _manifest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for batch in batches:
        rows = []
        for path, text in zip(batch["path"], batch["value"]):
            doc = yaml.safe_load(text) or {}
            if isinstance(doc, dict) and isinstance(doc.get("games"), list):
                entries = doc["games"]
            elif isinstance(doc, list):
                entries = doc
            else:
                # game id -> {kind: key} mapping
                entries = [{"game_key": k, **(v if isinstance(v, dict) else {"files": v})} for k, v in doc.items()]
            for position, entry in enumerate(entries):
                entry = entry if isinstance(entry, dict) else {"game_key": entry}
                key = entry.get("game_key", entry.get("game_id", entry.get("id")))
                fields = {k: (None if v is None else str(v)) for k, v in entry.items() if k not in ("game_key", "game_id", "id")}
                rows.append((path, position, None if key is None else str(key), fields))
        yield pd.DataFrame(rows, columns=["path", "position", "game_key", "fields"])


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """YAML manifests under ``path`` as one row per listed game: the file,
    the game's position in it, its key and its other fields as a map of text.

    Accepted shapes: a list of game entries (optionally under ``games``), or
    a mapping of game key to its fields. Each manifest file is parsed in one
    task; Spark spreads the files over the cluster."""
    texts = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )
    return texts.mapInPandas(
        _manifest_rows, "path string, position int, game_key string, fields map<string,string>"
    )
