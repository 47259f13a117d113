"""From raw documents to packed training sequences.

Five stages, each working on what the one before kept: quality rules, line
templates, near duplicates, benchmark decontamination and packing. All but the
last return the columns of ``documents``. Nulls, empty texts, repeated rows and
empty tables are handled as each stage's operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tryline.llm import decontamination, line_templates, packing, quality, simhash
from tryline.llm.queries import NEAR_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, tokenizer_file
from tryline.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Boilerplate lines go from all documents but the first; every document stays."""
    return line_templates.drop_template_lines(docs).drop("dropped_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_one_of_each(docs, shingle=SHINGLE_WORDS, max_bits=NEAR_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Benchmark passages go from the texts; every document stays."""
    return decontamination.cut_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
