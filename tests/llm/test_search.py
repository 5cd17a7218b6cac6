"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tailrisk.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _expected(documents, items, wanted):
    counts = [(i, _terms(text)) for i, text in documents]
    held = Counter(term for _, c in counts for term in c)
    n_all, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            size = 50 + 50 * c.total() * n_all // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in _terms(text) if t in c)
            scored += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(rows)


def _random_texts(rng, count):
    words = ["the", "The", "über", "ÜBER", "x1", "a-b", "日本", "rare"] + [f"w{i}" for i in range(60)]
    weights = [30, 10] + [3] * 6 + [1] * 60
    return [" ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("scan_rows", [1, 64, 4096])
@pytest.mark.parametrize("seed", [0, 1])
def test_result_equals_scoring_every_document(spark, monkeypatch, scan_rows, seed):
    monkeypatch.setattr(search, "SCAN_ROWS", scan_rows)
    rng = random.Random(seed)
    texts = _random_texts(rng, 400)
    texts += [texts[0]] * 60 + [None, "", "... !", "the " * 40_000]     # ties beyond the wanted ones
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    items = list(enumerate([*_random_texts(rng, 5), texts[0], None, "nothing shared?"]))
    result = search.best_documents(
        spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, n int").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"), wanted=20, block_chars=200)
    assert sorted(tuple(r) for r in result.collect()) == _expected(documents, items, 20)


def test_empty_tables_and_shared_item_ids(spark):
    documents = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "three"), (None, "one")], "item_id string, text string")
    assert search.best_documents(documents.limit(0), items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
    found = [(r.item_id, r.doc_id) for r in search.best_documents(documents, items).collect()]
    assert sorted(found, key=str) == [("a", 1), ("a", 2), (None, 1)]
