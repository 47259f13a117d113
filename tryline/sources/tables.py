"""Access to the landed tables of one data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lookup tables are fixed in size whatever the data volume, so joins against
# them can always be broadcast.
LOOKUP_TABLES = (
    "action_ontology",
    "position_ontology",
    "status_map",
    "rating_thresholds",
    "xp_weights",
    "model_coefficients",
)


class Catalog:
    """Reads ``<root>/<name>.parquet`` tables of one data set, once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def replaced(self, name: str, table: DataFrame) -> "Catalog":
        """The same tables but for one."""
        other = Catalog(self.spark, self.root)
        other._cache = {**self._cache, name: table}
        return other

    def stream(self, name: str) -> DataFrame:
        """Table ``name`` as a file stream with the table's schema. All files
        that wait come in one batch: each batch rewrites the tables of the
        games it touches, so splitting a backlog would rewrite them again and
        again. A table stored as one file is streamed from its folder with a
        file-name filter, since the file source lists folders."""
        schema = self.table(name).schema
        path = self.path(name)
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        reader = self.spark.readStream.schema(schema)
        if fs.getFileStatus(p).isDirectory():
            return reader.parquet(path)
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())

    @property
    def documents(self):
        """Current feed files and their decoded documents, staged once per
        catalog (see :class:`tryline.sources.documents.FeedDocuments`)."""
        if "_documents" not in self.__dict__:
            from tryline.sources.documents import FeedDocuments

            self.__dict__["_documents"] = FeedDocuments(self.table("feed_files"))
        return self.__dict__["_documents"]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
