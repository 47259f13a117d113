"""Judge URLs by explicit rules and by the words in their host and path.

Host names run words together ("freebets"). A unigram model, counted over the
words that URLs write apart (path parts and hyphenated host labels), splits
them by the Viterbi algorithm. A multinomial naive Bayes model then weighs the
words: it learns from all URLs, where hosts with a listed word are the
unwanted ones, and so also knows the words that keep such company.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.spans import unused
from tryline.session import stage

#: Words of advertising, gambling, pharmacy, adult and spam hosts.
UNWANTED_WORDS = (
    "ad", "ads", "adserver", "adult", "advert", "banner", "bet", "bets", "betting", "casino", "cialis", "click", "clickbait",
    "escort", "gambling", "jackpot", "loans", "lottery", "nude", "payday", "pharma", "pharmacy", "pills", "poker", "popup", "porn",
    "sex", "slots", "spam", "tracker", "tracking", "viagra", "warez", "xxx",
)
#: Longest word that a host name is split into; longer stretches are one unknown word.
LONGEST_WORD = 20


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (between ``://`` and the next ``/``, ``?`` or ``#``; A-Z in
    lower case) and ``path`` (up to ``?`` or ``#``). Both are empty for a null
    URL or one without ``://``; columns of these names are replaced."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    body = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(body, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    path = F.regexp_extract(body, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": host, "path": path})


def _ruled(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null without one."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _parts(text: Column) -> Column:
    """Runs of letters and of digits, numbers generalised to "0"."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), r"\p{N}+", " 0 "), F.lit(r"([\p{L}0]+)"), F.lit(1))


def unigrams(urls: DataFrame) -> DataFrame:
    """``word`` and ``count`` over words that URLs write apart; listed words
    count once more, so that each is known."""
    labels = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    words = urls.select(F.explode(F.concat(_parts(F.col("path")), F.flatten(F.transform(labels, _parts)))).alias("word"))
    listed = urls.sparkSession.createDataFrame([(w,) for w in UNWANTED_WORDS], "word string")
    return words.unionByName(listed).groupBy("word").count()


def best_split(name: str, known: dict[str, float], total: float) -> list[str]:
    """The likeliest words of ``name``; a word unknown to the model costs more
    with each character."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = known.get(name[start:end])
            cost = math.log(total / count) if count else math.log(total) + 3.0 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into ``words``. The word counts come to the
    names by a join on their substrings, so neither table has to be small."""
    total = float(counts.agg(F.sum("count")).first()[0] or 1)
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    spans = starts.select("name", F.explode(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_WORD)), lambda n: F.substring("name", F.col("start"), n))).alias("word")).distinct()
    known = spans.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [best_split(name, dict(known or {}), total) for name, known in zip(batch["name"], batch["known"])]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the longest fitting
    rule, else null), ``unwanted_score`` (log odds of the words) and
    ``verdict``: the rule's, else ``block`` for positive odds and ``allow``.

    A URL without a host has no words and is judged by the share of unwanted
    URLs alone. Repeated rows are judged alike; one row per input row.
    """
    pages = with_host_and_path(pages.drop("rule", "unwanted_score", "verdict"), url)
    urls = stage(pages.select("host", "path").withColumn("shape", F.regexp_replace("path", r"\p{N}+", "0")).groupBy("host", "shape").agg(F.count("*").alias("pages"), F.min("path").alias("path")), "urls")
    hosts = urls.select("host").distinct().select("host", F.explode(F.flatten(F.transform(F.split("host", r"\."), _parts))).alias("name"))
    names = segmented(hosts.select("name").distinct(), unigrams(urls))
    host_words = stage(hosts.join(names, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words")), "hosts")

    # The model: how often each word stands in unwanted and in other URLs.
    listed = F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED_WORDS)))
    known = urls.join(host_words, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
    known = known.select("host", "shape", "pages", F.concat("host_words", _parts(F.col("path"))).alias("words"), listed.cast("int").alias("bad"))
    tokens = known.select("*", F.explode("words").alias("word"))
    seen = stage(tokens.groupBy("word").agg(F.sum(F.col("pages") * F.col("bad")).alias("bad"), F.sum(F.col("pages") * (1 - F.col("bad"))).alias("good")), "words")
    sums = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    prior = known.agg(F.coalesce(F.sum(F.col("pages") * F.col("bad")), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 1) / (sums[0] + sums[2] + 1)) - F.log((F.col("good") + 1) / (sums[1] + sums[2] + 1))
    base = math.log((prior[0] + 1) / (prior[1] - prior[0] + 1))
    scores = tokens.select("host", "shape", "word").join(seen.select("word", odds.alias("odds")), "word").groupBy("host", "shape").agg(F.sum("odds").alias("odds"))

    rule, verdict = _ruled(rules)
    shape, found = unused(pages, "shape", "odds")
    scores = scores.withColumnsRenamed({"shape": shape, "odds": found})
    return (
        pages.withColumn(shape, F.regexp_replace("path", r"\p{N}+", "0")).join(scores, ["host", shape], "left")
        .withColumn("unwanted_score", F.coalesce(found, F.lit(0.0)) + base)
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(verdict, F.when(F.col("unwanted_score") > 0, "block").otherwise("allow")))
        .select(*pages.columns, "rule", "unwanted_score", "verdict")
    )
