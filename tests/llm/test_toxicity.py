"""Toxic passages against a plain search, and accuracy on held-out texts."""

import numpy as np
from pyspark.sql import functions as F

from tryline.llm.toxicity import fit, passages, score


def plain(values, first=0):
    """Take the highest-scoring passage, then search on both sides of it."""
    sums = np.concatenate(([0.0], np.cumsum(values)))
    best = max(((sums[b] - sums[a], -(b - a), a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    weight, _, a, b = best
    return plain(values[:a], first) + [(first + a, first + b - 1, weight)] + plain(values[b:], first + b)


def test_passages_equal_a_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        values = np.where(rng.random(30) < 0.6, -0.3, rng.normal(0.2, 2, 30))
        weighted = np.flatnonzero(values != -0.3)
        found = passages(weighted.tolist(), values[weighted].tolist(), gap=0.3)
        wanted = plain(values)
        assert [f[:2] for f in found] == [w[:2] for w in wanted]
        assert np.allclose([f[2] for f in found], [w[2] for w in wanted])
    assert passages([], []) == []


def _texts(n, seed):
    """Texts made up for the test; one in five holds some invented insults."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abdeilmnorstu"), rng.integers(2, 9))) for _ in range(3000)]
    rows = []
    for k in range(n):
        text = rng.choice(words, rng.integers(20, 200)).tolist()
        toxic = k % 5 == 0
        if toxic:
            at = rng.integers(0, len(text))
            text[at:at] = [f"Zworg{e}" for e in rng.choice(["", "s", "ing", "elt", "oth"], 4)]
        rows.append((k, " ".join(text), int(toxic)))
    return rows


def test_learns_from_labels(spark):
    rows = _texts(1500, 4)
    docs = spark.createDataFrame(rows, "id int, text string, toxic int")
    model = fit(docs.where("id < 1000"))
    extra = spark.createDataFrame([(5000, None, 0), (5001, "", 0), (5002, "calm " * 200_000, 0), (5003, "ZWORGING zworgs zworgelt zworg", 1), (5003, "ZWORGING zworgs zworgelt zworg", 1)], "id int, text string, toxic int")
    held_out = docs.where("id >= 1000").union(extra).withColumns({"best": F.lit(1), "toxicity": F.lit("x"), "weight": F.lit("y")})
    scored = score(held_out, model).toPandas()
    assert len(scored) == 505 and scored["toxicity"].between(0, 1).all() and (scored["weight"] == "y").all()
    wrong = (scored["toxicity"] >= 0.7) != (scored["toxic"] == 1)
    assert wrong.sum() <= 3
    assert not wrong[scored["id"] >= 5000].any()
    spans = scored[scored["id"] == 5003]["toxic_passages"].tolist()
    assert [s["words"] for s in spans[0]] == [4] and spans[0][0]["weight"] == spans[1][0]["weight"]


def test_without_both_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text", 0), (2, None, None)], "id int, text string, toxic int")
    assert [r["toxicity"] for r in score(docs, fit(docs)).collect()] == [0.0, 0.0]
    assert score(docs.limit(0), fit(docs.limit(0))).count() == 0
