"""Drop boilerplate lines that many documents share up to variable fields.

Lines are parsed like log messages, by a tree of fixed depth: the number of
tokens, then the leading tokens. Within a leaf, a template's constants are
about equally frequent at their places and its fields' values are rarer, so a
token is constant if it is frequent next to the other tokens of its line. That
holds for any number of lines and of templates in a leaf. Lines with the same
constants are one template, and a template that enough documents hold is
boilerplate: only the first of them keeps it. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.spans import unused
from tryline.session import stage

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: Documents that make a template boilerplate, and least lines that share a constant.
MIN_DOCUMENTS = 10
#: Least share of constant tokens in a template.
MIN_CONSTANT = 0.7
#: A constant is in more than this share of the lines that have the line's
#: MIN_CONSTANT most frequent tokens; two values of a field can't both be.
MIN_LINES = 0.5


def _key(text: str, doc_id: str) -> list[Column]:
    """What tells documents apart, in the order in which they keep a template."""
    return [F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("body")]


def _parsed(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Each line with a word: its document, place, digits generalised, and leaf."""
    lines = docs.select(F.struct(*_key(text, doc_id)).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.where(F.col("line").rlike(r"[^ \t-\r]")).withColumn("line", F.regexp_replace("line", "[0-9]+", "0"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.withColumn("leaf", F.xxhash64(tokens, F.substring_index("line", " ", DEPTH)))


def template_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines that are boilerplate: ``doc`` (its key), ``place`` in the text,
    ``template`` and ``keeper``, the document that keeps the template."""
    lines = _parsed(docs, text, doc_id)
    full = lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf")
    lines = stage(lines.join(full, "leaf", "left_semi").withColumn("wording", F.xxhash64("line")), "lines")

    wordings = lines.groupBy("leaf", "wording").agg(F.count("*").alias("lines"), F.any_value("line").alias("line"))
    tokens = wordings.select("leaf", "wording", "lines", F.posexplode(F.split("line", " ")).alias("at", "token"))
    frequent = tokens.groupBy("leaf", "at", "token").agg(F.sum("lines").alias("seen")).where(F.col("seen") >= min_documents)
    known = tokens.join(frequent, ["leaf", "at", "token"], "left")
    mark = F.when(F.col("seen").isNotNull(), F.struct("seen", F.shiftright(F.xxhash64("at", "token"), 20).alias("mark")))
    ranked = (
        known.groupBy("leaf", "wording")
        .agg(F.sort_array(F.collect_list(mark), asc=False).alias("marks"), F.ceil(MIN_CONSTANT * F.count("*")).cast("int").alias("least"))
        .where(F.size("marks") >= F.col("least"))
        .withColumn("usual", F.element_at("marks", F.col("least"))["seen"])
    )
    # A template is named by its leaf and the sum of its constants' hashes.
    constants = F.aggregate(
        "marks",
        F.struct("usual", F.lit(0).cast("long").alias("sum")),  # evaluates "usual" once for each line
        lambda n, m: F.struct(n["usual"].alias("usual"), (n["sum"] + F.when(m["seen"] > MIN_LINES * n["usual"], m["mark"]).otherwise(0)).alias("sum")),
        lambda n: n["sum"],
    )
    templates = ranked.select("leaf", "wording", F.xxhash64("leaf", constants).alias("template"))
    found = lines.join(templates, ["leaf", "wording"]).select("doc", "place", "template")
    recurring = (
        found.groupBy("template", "doc").agg(F.lit(1).alias("one"))
        .groupBy("template").agg(F.count("*").alias("documents"), F.min("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    return found.join(recurring.drop("documents"), "template")


def drop_template_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take boilerplate lines out of the texts and add ``dropped_lines``, their
    number (a column of that name is replaced).

    The document with the smallest id (nulls last) keeps the lines of a
    template. Every row stays, also when no text is left; repeated rows lose
    the same lines, and null and empty texts stay as they are.
    """
    docs = docs.drop("dropped_lines")
    places_name, doc_name = unused(docs, "template_places", "template_doc")
    lines = template_lines(docs, text, doc_id, min_documents).where("doc != keeper")
    places = lines.groupBy("doc").agg(F.collect_set("place").alias(places_name)).withColumnRenamed("doc", doc_name)
    joined = docs.join(places.hint("shuffle_hash"), F.struct(*_key(text, doc_id)) == F.col(doc_name), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains(places_name, k)), "\n")
    return joined.select(
        *(F.when(F.col(places_name).isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else F.col(c) for c in docs.columns),
        F.coalesce(F.size(places_name), F.lit(0)).alias("dropped_lines"),
    )
