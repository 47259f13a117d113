"""Per-game tables kept exact by Structured Streaming.

Every live result in this package depends only on the rows of one game: the
play-by-play facts of a game, its cumulative xP and win probability, its
snapshot metrics. A late, resent or replayed row can therefore change only
its own game's results, but it can change all of them (a smaller first clock
value moves every game time; a late event moves every later cumulative sum).

Each micro-batch (``foreachBatch``) does three things:

1. upserts its raw rows into a *state* table, the inputs seen so far with one
   row per input key;
2. recomputes the results of the games in the hash buckets the batch touched,
   with the same DataFrame function the batch job uses;
3. replaces those buckets in the *result* table.

Both tables are split into ``buckets`` hash buckets of the game key, and a
batch rewrites only the buckets it touched, so the work per batch follows the
live games, not the history. A bucket's rows are written to a new folder and
then published by a small pointer file (bucket to folder), so a batch that
fails midway leaves the previous state readable, and a batch replayed after a
restart repeats the same deterministic writes. The final tables do not depend
on arrival order, micro-batch splits or restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tryline.sinks.buckets import BucketedTable, bucket_of
from tryline.sources.documents import latest_by

class GameStream:
    """State and result tables of one per-game streaming job.

    ``state_key`` and ``state_order`` decide which raw row is kept per input
    key (best first); ``game_key`` says which game a state row belongs to.
    ``outputs`` maps each result table's name to a function that turns state
    rows of some games into those games' result rows, each carrying its game
    key in the column ``_game`` (which places it in the same bucket as its
    inputs and is dropped from :meth:`table`).

    With ``event_time`` and ``expire_after`` (an interval such as
    ``"6 hours"``), a game whose latest event is older than the newest event
    seen by the batch minus ``expire_after`` is finished: its state moves from
    the active table to an archive, so later batches no longer rewrite it. A
    late row for a finished game brings its state back, so results stay exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_schema: StructType,
        state_key: list[str],
        state_order: list[Column],
        game_key: Column,
        outputs: dict[str, Callable[[DataFrame], DataFrame]],
        buckets: int = 64,
        event_time: str | None = None,
        expire_after: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = BucketedTable(spark, f"{self.root}/state", state_schema)
        self.archive = BucketedTable(spark, f"{self.root}/archive", state_schema)
        empty = spark.createDataFrame([], state_schema)
        # Each result table's schema is what its function returns.
        self.outputs = {
            name: (BucketedTable(spark, f"{self.root}/{name}", compute(empty).schema), compute)
            for name, compute in outputs.items()
        }
        self.state_key = state_key
        self.state_order = state_order
        self.game_key = game_key
        self.buckets = buckets
        self.event_time = event_time
        self.expire_after = expire_after

    def _bucket(self) -> Column:
        return bucket_of(self.game_key, self.buckets)

    def _work(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch's merged state once and read it back, since the
        state, the archive and every output are derived from it."""
        path = f"{self.root}/work/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body."""
        batch = batch.select(*self.state.schema.fieldNames())
        # At most ``buckets`` small integers reach the driver.
        touched = sorted(r[0] for r in batch.select(self._bucket().alias("b")).distinct().collect())
        if not touched:
            return
        batch_games = batch.select(self.game_key.alias("_g")).distinct()
        archived = self.archive.read(touched).withColumn("_g", self.game_key)
        revived = archived.join(batch_games, "_g", "left_semi").drop("_g")
        merged = latest_by(
            self.state.read(touched).unionByName(revived).unionByName(batch), self.state_key, self.state_order
        )
        merged = self._work(batch_id, merged.withColumn("_g", self.game_key))

        active, finished = merged, None
        if self.event_time and self.expire_after:
            newest = merged.agg(F.max(self.event_time)).first()[0]
            if newest is not None:
                last = merged.groupBy("_g").agg(F.max(self.event_time).alias("_last"))
                horizon = F.lit(newest) - F.expr(f"INTERVAL {self.expire_after}")
                done = last.filter(F.col("_last") < horizon).select("_g")
                finished = merged.join(done, "_g", "left_semi")
                active = merged.join(done, "_g", "left_anti")
        # The archive comes first: if the batch fails in between, its retry
        # finds finished games in both tables and archives them again.
        if self.event_time and self.expire_after:
            kept_archive = archived.join(merged.select("_g").distinct(), "_g", "left_anti").drop("_g")
            moved = kept_archive if finished is None else kept_archive.unionByName(finished.drop("_g"))
            self.archive.replace(batch_id, moved, touched, self._bucket())
        self.state.replace(batch_id, active.drop("_g"), touched, self._bucket())

        games = merged.select(F.col("_g").alias("_game")).distinct()
        state = merged.drop("_g")
        for table, compute in self.outputs.values():
            fresh = compute(state).select(*table.schema.fieldNames())
            # Games of these buckets that were not recomputed keep their rows.
            others = table.read(touched).join(games, "_game", "left_anti")
            table.replace(batch_id, others.unionByName(fresh), touched, bucket_of("_game", self.buckets))

    def run(self, source: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the stream; ``trigger`` is passed to ``DataStreamWriter.trigger``
        (default: process what is available, then stop)."""
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def table(self, name: str) -> DataFrame:
        """The current rows of one result table."""
        return self.outputs[name][0].read().drop("_game")
