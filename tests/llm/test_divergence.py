"""Source divergence against exact plain Python arithmetic."""

import re
from collections import Counter, defaultdict

import numpy as np

from tryline.llm.divergence import source_divergence


def plain(rows, least, top):
    groups, documents = defaultdict(Counter), Counter()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        documents.update((lang or "", t) for t in set(terms))
    result = []
    for lang in {g[0] for g in groups}:
        kept = [t for (own, t), n in documents.items() if own == lang and n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}
        own[None] = sum(own.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept} for s, c in own.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in own.keys() - {None}:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in own.keys() - {None, s}]
            terms = [(-apart(share[s][t], share[None][t]), t.encode()) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)]
    return sorted(result)


def test_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    words = ["The", "the", "ab", "abc", "abcdefgh", "abcdefgi", "É", "éa", "zz9top", "longest-word", "q", "rarely"]
    rows = []
    for k in range(260):
        p = rng.dirichlet(np.ones(len(words)))
        own = rng.choice(words, rng.integers(0, 40), p=p)
        rows.append((" ".join(own), ["en", "de", None][k % 3], [f"s{k % 5}", None, "ü"][k % 4 % 3]))
    rows += [(None, "en", "empty"), ("", "fr", "a"), ("only once", "fr", "b"), ("abc " * 5000, "en", "s1")] + [rows[1]] * 30
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, count int").repartition(6)
    assert sorted(map(tuple, source_divergence(docs, 10, 4).collect())) == plain(rows, 10, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
