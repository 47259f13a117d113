"""Keyed tables stored as Parquet folders.

Plain Parquet has no MERGE. Upserted tables are split by a part value (the
provider, for provider-salted keys) and, inside a part, into hash buckets of
the first key column (:class:`tryline.sinks.buckets.BucketedTable`). An upsert
reads only the buckets its keys fall in, joins the updates in
(:func:`tryline.operators.keyed.upsert`) and publishes new folders for those
buckets, so a load of new games rewrites a share of the history that follows
the load, not the whole table; the input is never overwritten while it is
being read. Tables that are written whole or appended to keep one versioned
folder per part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tryline.operators.keyed import latest_by_key, upsert
from tryline.sinks.buckets import BucketedTable, bucket_of

SHARED = "_shared"
#: Hash buckets of one season in tables that are replaced by game.
SEASON_BUCKETS = 16


class KeyedStore:
    """Keyed tables under one root; ``buckets`` hash buckets per upserted part."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.metrics: list[dict] = []

    # -- file system helpers (Hadoop FileSystem, so any shared store works)
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _part_dir(self, name: str, part: str | None) -> str:
        return f"{self.root}/{name}/part={part or SHARED}"

    def _versions(self, name: str, part: str | None) -> list[str]:
        return [v for v in self._children(self._part_dir(name, part)) if v.startswith("v=")]

    def _complete(self, path: str) -> bool:
        fs, p = self._fs(f"{path}/_SUCCESS")
        return fs.exists(p)

    def _latest_version(self, name: str, part: str | None) -> str | None:
        """The newest version a write finished: a version folder left by a
        failed job has no ``_SUCCESS`` marker and is skipped."""
        base = self._part_dir(name, part)
        for v in reversed(self._versions(name, part)):
            if self._complete(f"{base}/{v}"):
                return f"{base}/{v}"
        return None

    def _next_version(self, name: str, part: str | None) -> str:
        versions = self._versions(name, part)
        n = int(versions[-1].rsplit("=", 1)[1]) + 1 if versions else 1
        return f"{self._part_dir(name, part)}/v={n:06d}"

    # -- public API
    def read(self, name: str) -> DataFrame | None:
        """The current rows of a table: per part, the published buckets or
        the latest finished version, plus every finished appended folder."""
        frames = []
        for part_dir in self._children(f"{self.root}/{name}"):
            part = part_dir.split("=", 1)[1]
            base = f"{self.root}/{name}/{part_dir}"
            bucketed = BucketedTable(self.spark, base)
            if bucketed.exists():
                frames.append(bucketed.read())
            else:
                latest = self._latest_version(name, None if part == SHARED else part)
                if latest:
                    frames.append(self.spark.read.parquet(latest))
            appended = [f"{base}/appended/{a}" for a in self._children(f"{base}/appended")]
            appended = [a for a in appended if self._complete(a)]
            if appended:
                frames.append(self.spark.read.parquet(*appended))
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: list[str],
        order: list[Column] | None = None,
        part: str | None = None,
    ) -> DataFrame:
        """Upsert ``updates`` into table ``name`` (one part) and record rows
        offered and written. Only the hash buckets of the updates' keys are
        read and rewritten."""
        table = BucketedTable(self.spark, self._part_dir(name, part))
        bucket = bucket_of(F.col(keys[0]).cast("string"), self.buckets)
        # At most ``buckets`` small integers reach the driver.
        touched = sorted(r[0] for r in updates.select(bucket.alias("b")).distinct().collect())
        tag = f"{name}_{part or SHARED}_{len(self.metrics)}"
        offered = Observation(f"offered_{tag}")
        written = Observation(f"written_{tag}")
        updates = updates.observe(offered, F.count(F.lit(1)).alias("rows"))
        if "game_id" in keys:  # a game's rows mostly come together; moved together, they compress well
            updates = updates.repartition("game_id")
        updates = latest_by_key(updates, keys, order)
        updates = updates.observe(written, F.count(F.lit(1)).alias("rows"))
        target = table.read(touched) if table.exists() else None
        merged = upsert(target, updates, keys, deduplicated=True)
        if touched:
            table.replace(table.next_id(), merged, touched, bucket)
            counts = (int(offered.get.get("rows", 0)), int(written.get.get("rows", 0)))
        else:
            counts = (0, 0)
        self.metrics.append({"table_name": name, "part": part or SHARED, "offered": counts[0], "written": counts[1]})
        return table.read() if table.exists() else self.spark.createDataFrame([], merged.schema)

    def replace_games(self, name: str, rows: DataFrame, games: DataFrame, part: str | None = None) -> None:
        """Make ``rows`` all that part of a table holds of some games.

        ``games`` lists their ``game_id`` with each ``season`` (a year) that
        the games have or had, ``rows`` carry both columns. The table is split
        by season first, so that other seasons' files stay as they are.
        """
        table = BucketedTable(self.spark, self._part_dir(name, part))
        bucket = F.col("season") * SEASON_BUCKETS + bucket_of("game_id", SEASON_BUCKETS)
        touched = sorted(r[0] for r in games.select(bucket.alias("b")).distinct().collect())  # SEASON_BUCKETS a season
        count = 0
        if touched:
            counted = Observation(f"rows_{name}_{part or SHARED}_{uuid.uuid4().hex[:8]}")
            rows = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
            if table.exists():
                kept = table.read(touched).join(games.select("game_id"), "game_id", "left_anti")
                rows = rows.unionByName(kept, allowMissingColumns=True)
            table.replace(table.next_id(), rows, touched, bucket)
            count = int(counted.get.get("rows", 0))
        self.metrics.append({"table_name": name, "part": part or SHARED, "offered": count, "written": count})

    def append(self, name: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Plain insert: the new rows go to a folder of their own, so an
        append writes only what it adds; readers union every finished one."""
        folder = f"{self._part_dir(name, part)}/appended/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(folder)
        return self.read(name)

    def write(self, name: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Write a new version holding exactly ``rows``."""
        out = self._next_version(name, part)
        rows.write.mode("errorifexists").parquet(out)
        return self.spark.read.parquet(out)
