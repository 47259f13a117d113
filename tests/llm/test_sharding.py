"""Shards are balanced, gapless and keep equal texts together. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tryline.llm.sharding import assign_shards


def test_shards(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["word", "é", "longerword"], k=rng.randint(1, 300))) for _ in range(3000)]
    texts += [texts[0]] * 1500 + ["copied text"] * 60 + [None, "", None]  # one text is a third of all rows
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id int, text string")
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    size, slots, count = Counter(), defaultdict(list), Counter()
    for r in rows:
        size[r.shard] += r.size
        count[r.shard] += 1
        slots[r.shard].append(r.slot)
    assert sum(size.values()) == sum(len((t or "").encode()) + 1 for t in texts)
    assert max(size.values()) < 1.01 * min(size.values())
    assert max(count.values()) < 1.25 * min(count.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({r.shard for r in rows if r.size == 12 and r.tokens == 2}) == 1
    assert assign_shards(docs.limit(0), 4).count() == 0
