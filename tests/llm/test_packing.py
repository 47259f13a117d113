"""Packing plans, places and token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tryline.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def _best(lengths, capacity):
    """Fewest sequences, by trying everything."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            rest = [*rooms]
            rest[rest.index(room)] -= lengths[k]
            place(k + 1, rest)
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_fixed_fillings_never_cost_a_sequence():
    rng = random.Random(1)
    for _ in range(150):
        lengths = sorted(rng.choices(range(1, 21), k=rng.randint(1, 8)), reverse=True)
        left = Counter(lengths)
        fixed = packing.dominance(left, 20)
        assert all(sum(length * n for length, n in filling) <= 20 for filling, _ in fixed)
        assert sum(times for _, times in fixed) + _best(sorted(left.elements(), reverse=True), 20) == _best(lengths, 20)


def _filled(rows, capacity):
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_places_are_gapless_and_few(spark):
    rng = random.Random(2)
    lengths = [5] * 400 + [1] * 300 + [100] * 7 + [rng.randint(1, 100) for _ in range(800)]
    items = spark.createDataFrame([(k % 900, n) for k, n in enumerate(lengths)], "id int, length long")
    rows = packing.pack(items, ["id"], 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert _filled(rows, 100) <= -(-sum(lengths) // 100) + 2
    assert packing.pack(items.limit(0), ["id"], 100).count() == 0
    with pytest.raises(ValueError):
        packing.pack(items, ["id"], 99)


def test_documents_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = [None, "", " \n", "One two.", "One two.", "<|endoftext|> don't ÀÉ ́x\x1cy", "word " * 300]
    docs = spark.createDataFrame([(k or None, t) for k, t in enumerate(texts)], "doc_id int, text string")
    rows = packing.pack_documents(docs, tokenizer, 64).collect()
    _filled(rows, 64)
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(pieces[r.doc_id or 0]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id or 0] += r.ids
    assert pieces == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
