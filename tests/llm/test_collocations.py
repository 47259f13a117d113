"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np

from tryline.llm.collocations import collocations


def plain(rows, least, best):
    words, phrases = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            phrases.update((lang, *own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    wanted = {p: a for p, a in phrases.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *own), a in wanted.items():
        for k in range(2, len(own)):
            for i in range(len(own) - k + 1):
                inner = (lang, *own[i : i + k])
                if 100 * a >= 80 * wanted[inner]:
                    covered.add(inner)
    result = []
    for lang in words:
        own = []
        for p, a in wanted.items():
            if p[0] == lang and p not in covered:
                cuts = [(2000000 * a // (phrases[p[:k]] + phrases[(lang, *p[k:])]), k) for k in range(2, len(p))]
                score, k = min(cuts)
                own.append((-score, -a, " ".join(p[1:]).encode(), phrases[p[:k]], phrases[(lang, *p[k:])]))
        own.sort()
        result += [(lang, n, p.decode(), -a, left, right, words[lang], -s) for n, (s, a, p, left, right) in enumerate(own[:best], 1)]
    return sorted(result)


def test_equals_a_plain_count(spark):
    rng = np.random.default_rng(3)
    words = ["New", "york", "É", "the", "of", "a b", "city", "x1", "und", "-"]
    gaps = [" ", "  ", "\t", ". ", "\n", ",", "!? ", " \r"]
    rows = []
    for k in range(300):
        own = rng.choice(words, rng.integers(0, 30), p=[0.2, 0.2, 0.05, 0.15, 0.15, 0.05, 0.05, 0.05, 0.05, 0.05])
        space = rng.choice(gaps, len(own), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append(("".join(a + b for a, b in zip(own, space)), ["en", "de", None][k % 3]))
    rows += [(None, "en"), ("", "fr"), (" ", None), ("new york " * 3000, "en")] + [rows[0]] * 40
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, count int").repartition(7)
    for best in (2000, 5):
        assert sorted(map(tuple, collocations(docs, 30, best).collect())) == plain(rows, 30, best)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
