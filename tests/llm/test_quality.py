"""Counts against plain Python, and thresholds that follow their group."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tryline.llm import quality


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    hit = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or ""))


def test_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a " * 8, "a " * 9, "1 2 3 4 5 6 7 8 9\n" * 3, "x\n x\nx\nx \r\nx\n\n", "é#ß *|<> &", "w" * 100000]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(7, 60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("n_words", F.lit("own column"))
    for r in quality.measured(docs).collect():
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == _plain(r.text), r.text


def test_thresholds_follow_the_source(spark):
    """The same share of symbols is usual in one made-up source and odd in another."""
    rng = random.Random(6)

    def text(symbols):
        return " ".join(rng.choice("abcdefgh") + str(rng.random())[2:6] + ("#" if k < symbols else "") for k in range(40))

    rows = [(k, text(0), "en", "prose") for k in range(200)] + [(1000 + k, text(rng.randint(16, 24)), "en", "code") for k in range(200)]
    rows += [(9001, text(20), "en", "prose"), (9002, text(20), "en", "code"), (9003, text(20), "en", "new"), (9004, text(0), None, None), (9005, None, "en", "prose"), (9006, "short", "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {*range(200), *range(1000, 1200), 9002, 9004} <= kept
    assert not kept & {9001, 9005, 9006}
    assert quality.keep_good(docs.limit(0)).count() == 0 and quality.keep_good(docs).columns == docs.columns


def test_limits_follow_the_spread_and_doubled_words_go(spark):
    """Made-up words: of one length in one source, of many lengths in another."""
    rng = random.Random(7)

    def text(letters):
        return " ".join("".join(rng.choices("abcdefgh", k=letters)) for _ in range(40))

    rows = [(k, text(5), "en", "even") for k in range(200)] + [(1000 + k, text(rng.randint(4, 8)), "en", "mixed") for k in range(200)]
    doubled = " ".join(w for w in text(5).split()[:8] for _ in range(5))
    rows += [(9001, text(10), "en", "even"), (9002, text(10), "en", "mixed"), (9003, doubled, "en", "even"), (9004, doubled, "en", "mixed")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {*range(200), *range(1000, 1200), 9002}
