"""Landed feed files: current landings, document validity, decoding and the
file-derived mlr manifest.

Providers land whole JSON documents as rows of ``feed_files`` (path, provider,
kind, landed_at, body). A path can land more than once; the latest landing is
the current one. Documents are decoded with declared schemas
(:mod:`tryline.sources.schemas`) in one pass that also tells whether the text
was a complete JSON document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tryline.functions.text import clean_quoted, file_stem, parse_start
from tryline.session import run_concurrently, stage
from tryline.sources import schemas

FILE_COLUMNS = ["path", "file_id", "provider", "kind", "landed_at", "body"]
TIMELINE_KINDS = ("match_timeline", "live_match_timeline")
MLR_GAME_KINDS = ("results", "match_report", "match_timeline", "live_match_timeline")

# Declared schema of every (provider, kind) pair, and whether the document is
# a top-level JSON array.
DOCUMENT_SCHEMAS = {
    ("mlr", "results"): (schemas.MLR_RESULTS, False),
    ("mlr", "match_report"): (schemas.MLR_REPORT, False),
    ("mlr", "match_timeline"): (schemas.MLR_TIMELINE, True),
    ("mlr", "live_match_timeline"): (schemas.MLR_TIMELINE, True),
    ("mlr", "snapshot"): (schemas.MLR_SNAPSHOT, False),
    ("urc", "match"): (schemas.URC_MATCH, False),
    ("sage", "team_stats"): (schemas.SAGE_TEAM_STATS, False),
    ("sage", "player_stats"): (schemas.SAGE_PLAYER_STATS, False),
    ("pulse", "match"): (schemas.PULSE_MATCH, False),
}


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (which should end with a
    unique column). Spark plans ``row_number() == 1`` as a window group limit,
    so duplicates are already thinned before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_feed_files(feed_files: DataFrame) -> DataFrame:
    """The current landing of each path: greatest ``landed_at``, then
    ``file_id``. All columns are kept unchanged, bodies included."""
    return latest_by(
        feed_files.select(*FILE_COLUMNS),
        ["path"],
        [F.col("landed_at").desc(), F.col("file_id").desc()],
    )


def game_key(path: Column | str = "path", provider: Column | str = "provider", kind: Column | str = "kind") -> Column:
    """The provider's game key encoded in a landed path.

    urc and pulse: the file name; sage: the name before ``_team_stats`` or
    ``_player_stats``; mlr: the folder after the year, or for snapshots the
    file name up to the first ``_``.
    """
    path = F.col(path) if isinstance(path, str) else path
    provider = F.col(provider) if isinstance(provider, str) else provider
    kind = F.col(kind) if isinstance(kind, str) else kind
    stem = file_stem(path)
    return (
        F.when((provider == "mlr") & (kind == "snapshot"), F.substring_index(stem, "_", 1))
        .when(provider == "mlr", F.get(F.split(path, "/"), 2))
        .when(provider == "sage", F.regexp_replace(stem, "_(team|player)_stats$", ""))
        .otherwise(stem)
    )


def complete_json(body: Column | str, top_level_array: bool = False) -> Column:
    """Whether ``body`` is one complete JSON object (or array) and no more.

    Two readings have to agree: as the only element of an array around it, it
    makes an array of length one, which text after the value, a second value
    and truncated text do not; and as the field of an object it passes the
    strict parser, which refuses single quotes, raw line breaks in strings and
    brackets that close too early.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    as_field = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "broken string", strict)
    opened = F.ltrim(F.translate(body, "\t\r\n", "   ")).startswith("[" if top_level_array else "{")
    return F.coalesce(alone & opened & as_field["broken"].isNull(), F.lit(False))


def parse_document(body: Column | str, schema_ddl: str, top_level_array: bool) -> tuple[Column, Column]:
    """Decode ``body`` with a declared schema.

    Returns ``(document, valid)``. ``valid`` is false unless the text is one
    complete JSON value with the expected top level; fields of another type
    than declared are null.
    """
    return F.from_json(body, schema_ddl), complete_json(body, top_level_array)


def decode(current: DataFrame, provider: str, kind: str) -> DataFrame:
    """Current files of one provider and kind with ``game_key``, the decoded
    ``doc`` and a ``valid`` flag; invalid files keep a null ``doc``.

    The text is parsed in a projection of its own, so the parser appears once
    in the plan.
    """
    schema_ddl, is_array = DOCUMENT_SCHEMAS[(provider, kind)]
    files = current.filter((F.col("provider") == provider) & (F.col("kind") == kind))
    key = "game_key" if "game_key" in current.columns else game_key().alias("game_key")
    base = ["path", "file_id", "provider", "kind", "landed_at", key]
    doc, valid = parse_document("body", schema_ddl, is_array)
    parsed = files.select(*base, valid.alias("valid"), doc.alias("_doc"))
    return parsed.select(
        "path", "file_id", "provider", "kind", "landed_at", "game_key",
        "valid", F.when(F.col("valid"), F.col("_doc")).alias("doc"),
    )


class FeedDocuments:
    """The current landing of every feed file and its decoded documents, each
    decoded kind computed once per run.

    Provider and kind follow from the path, so one kind's files are filtered
    before the latest landing per path is chosen: each kind shuffles only its
    own rows, and the kinds together move the feed once. Each decoded kind is
    staged, so the JSON text is parsed exactly once however many tables are
    derived from it.
    """

    def __init__(self, feed_files: DataFrame):
        self.feed_files = feed_files
        self._decoded: dict[tuple[str, str], DataFrame] = {}

    @property
    def files(self) -> DataFrame:
        """The current landing of every path (not staged: readers that only
        look at paths never carry the bodies)."""
        return latest_feed_files(self.feed_files)

    def _landings(self, provider: str, kind: str) -> DataFrame:
        return self.feed_files.filter((F.col("provider") == provider) & (F.col("kind") == kind))

    def of_games(self, provider: str, kind: str) -> DataFrame:
        """One decoded file per game key: the latest landing, whether valid or
        not, also if a game's file landed under two paths. Not staged: the rows
        lie by game key, so that joins by it do not move the documents again."""
        files = self._landings(provider, kind).select(*FILE_COLUMNS, game_key().alias("game_key"))
        newest = [F.col("landed_at").desc(), F.col("file_id").desc(), F.col("path").desc()]
        return decode(latest_by(files, ["game_key"], newest), provider, kind)

    def valid_of_games(self, provider: str, kind: str) -> DataFrame:
        """The latest valid document per game key among the current files. Not
        staged, and by game key, as :meth:`of_games`."""
        newest = [F.col("landed_at").desc(), F.col("file_id").desc()]
        files = self._landings(provider, kind).select(*FILE_COLUMNS, game_key().alias("game_key")).repartition("game_key")
        current = decode(latest_by(files, ["game_key", "path"], newest), provider, kind)
        return latest_by(current.filter("valid"), ["game_key"], newest)

    def _decode(self, provider: str, kind: str) -> DataFrame:
        mine = self._landings(provider, kind)
        return stage(decode(latest_feed_files(mine), provider, kind), f"decoded-{provider}-{kind}")

    def decoded(self, provider: str, kind: str) -> DataFrame:
        """``decode`` of one provider and kind, staged."""
        key = (provider, kind)
        if key not in self._decoded:
            self._decoded[key] = self._decode(provider, kind)
        return self._decoded[key]

    def prefetch(self, kinds: list[tuple[str, str]]) -> None:
        """Stage several (provider, kind) pairs at once (independent jobs)."""
        missing = [k for k in dict.fromkeys(kinds) if k not in self._decoded]
        staged = run_concurrently([lambda k=k: self._decode(*k) for k in missing])
        self._decoded.update(zip(missing, staged))


def document_flags(current: DataFrame) -> DataFrame:
    """One row per current path: game key, whether the
    body is one complete JSON value, whether the top level is a ``data`` envelope, and the
    UTF-8 size of the body."""
    valid = F.lit(False)
    for (provider, kind), (_, is_array) in DOCUMENT_SCHEMAS.items():
        valid = F.when((F.col("provider") == provider) & (F.col("kind") == kind), complete_json("body", is_array)).otherwise(valid)
    keys = F.expr("json_object_keys(body)")
    return current.select(
        "path",
        "provider",
        "kind",
        game_key().alias("game_key"),
        valid.alias("valid"),
        F.coalesce(F.array_contains(keys, "data"), F.lit(False)).alias("envelope"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
    )


def _address(root: str) -> str:
    return root if re.match(r"\w[\w+.-]*:", root) else f"file://{root}"


def list_files(spark: SparkSession, root: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """``path`` (relative to ``root``) and ``n_bytes`` of every file under a
    folder whose relative path starts with ``prefix`` and ends with ``suffix``.

    Folders are listed level by level, each level side by side, so a large
    landing zone isn't walked by one machine. Spark's own file source won't do:
    it leaves out empty files.
    """
    address = _address(root)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(address)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                rows = [[f.path[len(base) + 1 :] for f in found], [f.size or 0 for f in found], [f.type == fs.FileType.Directory for f in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.string(), pa.int64(), pa.bool_()))], ["path", "n_bytes", "folder"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, files = spark.createDataFrame([("",)], "path string"), None
    while not level.isEmpty():
        found = stage(level.repartition(parts, "path").mapInArrow(listed, "path string, n_bytes bigint, folder boolean"), "listing")
        own = found.filter(~F.col("folder") & F.col("path").startswith(prefix) & F.col("path").endswith(suffix)).drop("folder")
        files = own if files is None else files.union(own)
        level = found.filter("folder").select("path")
    return files


def store_files(current: DataFrame, root: str) -> int:
    """Write each row's ``body`` as a UTF-8 file at its ``path`` under a folder
    that all executors reach; returns the number of files. A repeated task
    writes the same files again."""
    address = _address(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(address)
        for batch in batches:
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body").to_pylist()):
                place = f"{folder}/{path}"
                system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                with system.open_output_stream(place, compression=None) as file:
                    file.write((body or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    written = current.select("path", "body").mapInArrow(write, "files bigint").agg(F.sum("files")).first()[0]
    return written or 0


def mlr_file_manifest(feed_files: DataFrame) -> DataFrame:
    """mlr games found from landed paths ``mlr/YYYY/<game>/<kind>.json``.

    One row per game key: the smallest year among its paths and the path of
    each file kind (the file name without ``.json``, compared exactly).
    Re-landed paths count once; snapshots are not game files.
    """
    pattern = r"^mlr/([0-9]{4})/([^/]+)/([^/]+)\.json$"
    paths = (
        feed_files.filter((F.col("provider") == "mlr") & F.col("path").startswith("mlr/"))
        .select("path")
        .filter(F.col("path").rlike(pattern))
        .distinct()
        .select(
            "path",
            F.regexp_extract("path", pattern, 1).cast("int").alias("year"),
            F.regexp_extract("path", pattern, 2).alias("game_key"),
            F.regexp_extract("path", pattern, 3).alias("file_kind"),
        )
    )
    return paths.groupBy("game_key").agg(
        F.min("year").alias("year"),
        *[F.max(F.when(F.col("file_kind") == k, F.col("path"))).alias(k) for k in MLR_GAME_KINDS],
    )


def manifest_games(feed_manifest: DataFrame) -> DataFrame:
    """The cleaned manifest: one row per provider and game key (the larger
    ``entry_id`` wins), with season dates and the start time parsed."""
    latest = latest_by(feed_manifest, ["provider", "game_key"], [F.col("entry_id").desc()])
    return latest.select(
        "provider",
        "game_key",
        "entry_id",
        "prefix",
        "data_source",
        "competition_id",
        "competition_name",
        "league_name",
        "organization_id",
        "organization_name",
        "sport_id",
        "sport_name",
        F.col("season_start").try_cast("date").alias("season_start"),
        F.col("season_end").try_cast("date").alias("season_end"),
        parse_start(clean_quoted("game_start_date")).alias("game_start"),
        F.col("league_start").try_cast("date").alias("league_start"),
        F.col("league_end").try_cast("date").alias("league_end"),
        "source_season_id",
        "source_league_id",
    )


# SQL of ``latest_feed_files`` over a table named ``feed_files``; tests run it
# in DuckDB and compare.
LATEST_FEED_FILES_SQL = """
SELECT path, file_id, provider, kind, landed_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS newest
    FROM feed_files) WHERE newest = 1
"""

# SQL of ``manifest_games`` over a table named ``feed_manifest``.
MANIFEST_GAMES_SQL = """
SELECT provider, game_key, competition_id, league_name, sport_id,
       TRY_CAST(season_start AS DATE) AS season_start, TRY_CAST(season_end AS DATE) AS season_end,
       TRY_STRPTIME(trim(regexp_replace(game_start_date, '[“”‘’"'']', '', 'g')), '%Y-%m-%d %H:%M:%S') AS game_start
FROM (SELECT *, row_number() OVER (PARTITION BY provider, game_key ORDER BY entry_id DESC) AS newest
      FROM feed_manifest) WHERE newest = 1
"""

# SQL of ``mlr_file_manifest`` over a table named ``feed_files``.
_MLR_PATH = r"^mlr/([0-9]{4})/([^/]+)/([^/]+)\.json$"
MLR_FILE_MANIFEST_SQL = f"""
WITH p AS (SELECT DISTINCT path FROM feed_files
           WHERE provider = 'mlr' AND regexp_matches(path, '{_MLR_PATH}'))
SELECT regexp_extract(path, '{_MLR_PATH}', 2) AS game_key,
       min(CAST(regexp_extract(path, '{_MLR_PATH}', 1) AS INTEGER)) AS year,
""" + ",\n".join(
    f"       max(CASE WHEN regexp_extract(path, '{_MLR_PATH}', 3) = '{k}' THEN path END) AS {k}"
    for k in MLR_GAME_KINDS
) + """
FROM p GROUP BY 1
"""
