"""Fingerprints and near-duplicate groups against plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tryline.llm import simhash


def _plain(text, shingle):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    texts = [None, "", " \n", "one", "one Two", "one two three", "é" * 30 + " ß d e", "w" * 50000 + " a b c", *(" ".join(random.Random(k).choices("abcdefgh", k=k)) for k in range(40))]
    assert simhash.fingerprints_of(texts, 3).tolist() == [_plain(t, 3) for t in texts]
    assert simhash.fingerprints_of([], 3).tolist() == []


def _groups(prints, most):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    return root


@pytest.mark.parametrize("most", [0, 2, 4])
def test_groups_reach_through_chains(spark, most):
    rng = random.Random(most)
    prints = [0, 0, 1, -1]
    for _ in range(12):  # chains, each step within or just beyond the distance
        prints.append(rng.getrandbits(63))
        for _ in range(6):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3, 5]))))
    rows = [(k if k else None, p) for k, p in enumerate(prints)]
    got = {(r.doc_id or 0): r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"), most).collect()}
    root = _groups([p % 2**64 for p in prints], most)
    want = {k: min((j for j in range(1, len(prints)) if root[j] == root[k]), default=None) for k in range(len(prints))}
    assert got == want


def test_one_document_of_each_group_stays(spark):
    text = "these made up words stand for a longer text that was copied around"
    rows = [(3, text), (1, text), (1, text), (None, text), (4, "another text of its own with other words"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("fingerprint", F.lit("own column"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted((str(r.doc_id), (r.text or "")[:5]) for r in kept.collect())
    assert ids == [("1", "these"), ("4", "anoth"), ("None", "")]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)
