"""The language model equals one in plain Python, and contexts help on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from tryline.llm import suffix_tree


def _texts(seed, n):
    """Made-up sentences in which two words tell the next."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = [rng.choice("abcdef"), rng.choice("abcdef")]
        while len(words) < 40:
            words.append("abcdef"[(ord(words[-1]) * 3 + ord(words[-2])) % 6] if rng.random() < 0.9 else rng.choice("abcdefgh"))
        out.append(" ".join(words))
    return out


class PlainTree:
    """The same tree over tuples of words; None ends a text and stands before it."""

    def __init__(self, texts, depth, min_count):
        self.depth, self.seen = depth, Counter()
        for text in map(self.tokens, texts):
            for end in range(1, len(text)):
                self.seen.update(text[start : end + 1] for start in range(max(0, end - depth), end + 1))
        self.words = {s[0]: n for s, n in self.seen.items() if len(s) == 1}
        self.total = sum(self.words.values())
        self.next = defaultdict(dict)
        for s, n in self.seen.items():
            if len(s) > 1 and n >= min_count:
                self.next[s[:-1]][s[-1]] = n
        self.rest = {}
        for context in sorted(self.next, key=len):
            entries, total = self.next[context], self.seen[context]
            shorter = {w: self.p(context[1:], w) for w in entries}
            left, others = total - sum(entries.values()), max(1 - sum(shorter.values()), 1e-9)
            gain = sum(n * math.log(n / total / shorter[w]) for w, n in entries.items())
            gain += left * math.log(left / total / others) if left else 0
            if gain > 0.5 * math.log(self.total) * (len(entries) + 1):
                self.rest[context] = (left + 0.5 * len(entries)) / total / others

    @staticmethod
    def tokens(text):
        return (None, *(text or "").lower().split(), None)

    def root(self, word):
        return (self.words.get(word, 0) + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def p(self, context, word):
        if not context:
            return self.root(word)
        if context not in self.rest:
            return self.p(context[1:], word)
        if word in self.next[context]:
            return (self.next[context][word] - 0.5) / self.seen[context]
        return self.rest[context] * self.p(context[1:], word)

    def score(self, text):
        text = self.tokens(text)
        return sum(math.log10(self.p(text[max(0, k - self.depth) : k], text[k])) for k in range(1, len(text)))


def test_scores(spark):
    train = [*_texts(1, 300), None, "", "A b", *["the end of it"] * 12]
    tree = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    plain = PlainTree(train, suffix_tree.DEPTH, suffix_tree.MIN_COUNT)
    assert {len(c) for c in plain.rest} >= {1, 2}
    assert tree.table.where("rest is not null").count() == len(plain.rest)
    assert (tree.tokens, tree.distinct) == (plain.total, len(plain.words))

    held = [*_texts(2, 20), None, "", "A b C d", "new words only", "the end of it", "a " * 30000, None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(held)], "doc_id int, text string, code int")
    rows = {r.doc_id: r for r in suffix_tree.score(docs, tree).collect()}
    assert len(rows) == len(held)
    assert sum(rows[k].score for k in range(20)) > 0.6 * sum(rows[k].base_score for k in range(20))  # both are negative
    for k, text in enumerate(held):
        words = plain.tokens(text)[1:]
        assert (rows[k].n_tokens, rows[k].n_known) == (len(words), sum(w in plain.words for w in words))
        assert math.isclose(rows[k].base_score, sum(math.log10(plain.root(w)) for w in words), rel_tol=1e-9)
        assert math.isclose(rows[k].score, plain.score(text), rel_tol=1e-6)

    # After every context, the known words and the unknown one add up to 1.
    for context in plain.rest:
        assert math.isclose(sum(plain.p(context, w) for w in [*plain.words, "unknown"]), 1, rel_tol=1e-9)


def test_more_text_gives_a_larger_tree(spark):
    """Phrases of a fixed frequency stay in the tree however long the rest is."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    sizes = []
    for parts in (1, 4):
        texts = [f"start{p} goes before middle{p} and end{p}" for p in range(20 * parts) for _ in range(12)]
        texts += [" ".join(rng.choices(words, k=200)) for _ in range(100 * parts)]
        sizes.append(suffix_tree.fit(spark.createDataFrame([(t,) for t in texts], "text string")).table.where("rest is not null").count())
    assert sizes[1] > 3 * sizes[0] > 0


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string")
    tree = suffix_tree.fit(none)
    docs = spark.createDataFrame([("a b",)], "text string")
    row = suffix_tree.score(docs, tree).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, row.base_score)
    assert suffix_tree.score(none, tree).count() == 0
