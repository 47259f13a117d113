"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings every tryline job relies on: UTC wall clock, ANSI SQL, adaptive
# query execution with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tryline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the tryline defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and keyed tables under
    it, so it must be storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; tryline needs a shared folder for its tables")
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


#: Whether Spark removes a query's shuffle files as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's output."""
    path = work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_runs(spark: SparkSession) -> Iterator[None]:
    """Remove the run folders that the block makes when it ends. DataFrames
    over them can't be read any more, so results have to be stored elsewhere."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the
    checkpoint folder and read it back.

    Used where one expensive intermediate (decoded documents, the current
    landing of every file) feeds many tables: the work runs once, lineage is
    cut so a lost executor re-reads the table instead of re-parsing, and later
    reads still get column and nested-field pruning and partition pruning on
    ``partition_by``.
    """
    spark = df.sparkSession
    path = run_path(spark, f"stage-{name}")
    keep = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")  # the table replaces them
    if partition_by:
        # One task per partition value (large ones split by adaptive
        # execution) rather than a small file per task and value.
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    else:
        writer = df.write.mode("errorifexists")
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, keep)
    # The declared schema keeps an empty stage readable.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def run_concurrently(tasks: list, workers: int = 4) -> list:
    """Run independent Spark actions (callables without arguments) from a
    few driver threads and return their results in order.

    Small jobs leave most of a cluster idle; submitting independent ones
    together lets the scheduler fill the free cores. The first failure is
    raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]
