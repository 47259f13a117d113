"""The corpus operators applied to whole tables, one function each.

Every function takes the session and the folder of the tables ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.llm import collocations, decontamination, divergence, line_templates, packing, pages, quality, sharding, simhash, suffix_tree, toxicity, urls, warc
from tryline.session import stage

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
#: Two or fewer differing bits link two documents; shingles have three words.
NEAR_BITS, SHINGLE_WORDS = 2, 3
#: One document in five is held out from language-model training.
FOLDS, HELD_OUT = 5, 1
#: Blocks of documents that are scored one after the other, to need less disk.
SCORE_BLOCKS = 2
#: One document in three is held out from learning what is toxic.
TOXIC_FOLDS = 3
#: Scores from this on count as toxic.
TOXIC_SCORE = 0.7
SHARDS = 8
SEQUENCE_TOKENS = 2048
#: Date stated in archive records; the pages table has no fetch times.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def tokenizer_file() -> str:
    """The tokenizer that documents are packed with, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, span: n + span["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak_items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    prints = stage(simhash.with_fingerprints(docs, shingle=SHINGLE_WORDS).drop("text"), "fingerprints")
    groups = simhash.near_duplicates(prints, NEAR_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which page URLs to fetch: by rule, else by the words in host and path."""
    judged = urls.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted_score")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, without site templates."""
    texts = pages.extract_text(_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC records and read the archives back."""
    archives = warc.write_archives(_table(spark, sf_dir, "pages"), warc.archive_folder(spark), ARCHIVE_DATE)
    return warc.read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every text by a suffix tree learnt from four of five."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", suffix_tree.in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"))
    tree = suffix_tree.fit(docs.where("not held_out"))
    # Every document is in one block; a block's shuffle files go before the next one starts.
    blocks = [docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCORE_BLOCKS)) == k) for k in range(SCORE_BLOCKS)]
    scored = reduce(DataFrame.unionByName, [stage(suffix_tree.score(block, tree).drop("text"), "scores") for block in blocks])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def texts_without_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All texts without the boilerplate lines that many documents share."""
    return line_templates.drop_template_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard, of near-equal bytes, and its place there."""
    placed = sharding.assign_shards(_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = quality.judged(stage(quality.measured(docs).drop("text"), "quality"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    docs = _table(spark, sf_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, keep_ids=False)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from labels of two thirds."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", suffix_tree.in_fold("doc_id", TOXIC_FOLDS, HELD_OUT).alias("held_out"))
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs.where("not held_out").join(labels, "doc_id")))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_passages")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in the terms they use."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))
