"""The groups of the near-duplicate join against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from tailrisk.llm import near_duplicates


def _shingles(text, words):
    found = (text or "").lower().split()
    if len(found) < words:
        return {tuple(found)} - {()}
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def _expected(rows, words, percent):
    sets, group = [_shingles(text, words) for _, text in rows], list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= percent * len(one | other) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        smallest[g] = min(i, smallest.get(g, i))
    return sorted((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block_shingles", [600, 200_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_shingles):
    """Edited copies of one text, many only linked through others, in one and in many
    blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(3)
    base, rows = [f"w{rng.randrange(400)}" for _ in range(60)], []
    for i in range(200):
        text = list(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            text[rng.randrange(60)] = f"x{rng.randrange(30)}"
        rows.append((i, " ".join(text)))
    rows += [(300, None), (301, ""), (302, "one two"), (303, "One  TWO")]
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 4, 85)
