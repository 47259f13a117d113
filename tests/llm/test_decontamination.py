"""Benchmark passages against a plain search of all windows. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from tryline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, body in items:
        own = _words(body)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block", [None, 40])
def test_equals_plain_search(spark, monkeypatch, block):
    if block:  # several passes, a few items each
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "Dé", "e5", "ß"]
    items = [(str(k), " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([12, 5, 4, 3, 7, 0, 1 + 8])] + [("8", None), (None, "x y z"), ("9", "b c-a Dé e5 a, a!")]
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in (0, 1, 3, 10, 40, 200)] + [None, "", "!!", "x Y z", "x y", "z", items[0][1], items[0][1], "q " * 5000 + items[0][1].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "n_words").withColumnsRenamed({"n_words": "id"})
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"), window=4)
    for row in found.collect():
        assert (row.n_words, sum(s.words for s in row.leak_spans), row.leak_items) == _plain(row.text, items, 4), row.text


def test_cut_leaves_the_rest(spark):
    docs = spark.createDataFrame([(1, "Keep é this. One two THREE four! And this"), (2, None), (3, "clean")], "doc_id int, text string")
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    cut = decontamination.cut_leaks(docs, items)
    assert sorted(map(tuple, cut.collect())) == [(1, "Keep é this. ! And this"), (2, None), (3, "clean")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_leaks(docs, items).first().leak_items == []
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
