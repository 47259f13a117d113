"""Tables split into hash buckets of a key, published through pointer files.

Plain Parquet has no MERGE. Splitting a table into buckets of a key hash lets
a change rewrite only the buckets whose keys it touches: the new rows of
those buckets go to a new folder in one job, then a small pointer file makes
them current. Readers follow the newest pointer, so a job that fails before
publishing leaves the previous version readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


def bucket_of(game_key: Column | str, buckets: int) -> Column:
    """Hash bucket of a game key, stable across runs and engines' versions."""
    key = F.col(game_key) if isinstance(game_key, str) else game_key
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketedTable:
    """A table stored as one Parquet folder per hash bucket, published through
    pointer files.

    ``root/data/<batch>-<id>/_bucket=<k>/`` holds bucket ``k`` as written by
    one batch; ``root/_pointers/<batch>-<id>.json`` maps every bucket to the
    folder holding its current rows and records the schema. The newest pointer
    file is the table. Pointer files hold at most one entry per bucket, so
    reading one on the driver stays small however large the table grows.
    Folders a newer pointer no longer names are old versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema = schema

    @property
    def schema(self) -> StructType | None:
        if self._schema is None:
            stored = self._pointer_file().get("schema")
            self._schema = StructType.fromJson(json.loads(stored)) if stored else None
        return self._schema

    def exists(self) -> bool:
        return bool(self._pointer_names())

    # -- Hadoop file system access, so any shared store works
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _pointer_names(self) -> list[str]:
        fs, p = self._fs(f"{self.root}/_pointers")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))

    def next_id(self) -> int:
        """One more than the newest pointer's batch number."""
        names = self._pointer_names()
        return int(names[-1].split("-", 1)[0]) + 1 if names else 1

    def pointers(self) -> dict[str, str]:
        return self._pointer_file().get("buckets", {})

    def _pointer_file(self) -> dict:
        names = self._pointer_names()
        if not names:
            return {}
        fs, f = self._fs(f"{self.root}/_pointers/{names[-1]}")
        stream = fs.open(f)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def _publish(self, pointers: dict[str, str]) -> None:
        # Numbered by publication: a repeated batch comes after its first try.
        name = f"{self.next_id():012d}-{uuid.uuid4().hex[:8]}.json"
        fs, p = self._fs(f"{self.root}/_pointers/{name}")
        out = fs.create(p, False)
        try:
            doc = {"schema": self.schema.json(), "buckets": pointers}
            out.write(bytearray(json.dumps(doc, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of the given buckets (all buckets when ``None``)."""
        pointers = self.pointers()
        keys = sorted(pointers) if buckets is None else [str(b) for b in buckets if str(b) in pointers]
        paths = [f"{pointers[k]}/{BUCKET}={k}" for k in keys]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # recursiveFileLookup reads folders of different batches together
        # without treating their names as partition columns.
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def replace(self, batch_id: int, rows: DataFrame, buckets: list[int], bucket: Column) -> None:
        """Make ``rows`` the whole content of ``buckets``; ``rows`` sets the
        table's schema (older buckets read missing columns as null)."""
        self._schema = rows.schema
        folder = f"{self.root}/data/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing on the bucket gives each write task about one bucket
        # (adaptive execution splits a large one), instead of every task
        # writing a small file into every bucket.
        out = rows.select(*self.schema.fieldNames(), bucket.alias(BUCKET)).hint("rebalance", BUCKET)
        out.write.partitionBy(BUCKET).mode("errorifexists").parquet(folder)
        fs, p = self._fs(folder)
        written = {
            s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(p) if s.getPath().getName().startswith(BUCKET)
        }
        pointers = self.pointers()
        for b in buckets:
            if str(b) in written:
                pointers[str(b)] = folder
            else:
                pointers.pop(str(b), None)
        self._publish(pointers)
