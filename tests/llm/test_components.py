"""Connected components, in one task and in many."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tailrisk.llm.components import connected_components
from tailrisk.session import checkpoint_root


def _expected(edges):
    root = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {(node, least) for node, least in root.items() if node != least}


@pytest.mark.parametrize("task_edges", [7, 100_000])
def test_every_node_is_tied_to_the_smallest_it_reaches(spark, task_edges):
    random = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in random.integers(-60, 60, (50, 2))]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), task_edges).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(edges)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_of_few_edges_takes_few_steps(spark):
    written = lambda: len(list(Path(checkpoint_root(spark).replace("file:", "")).glob("tailrisk/components-*")))
    before = written()
    found = connected_components(spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b"))
    assert found.where("root = 0").count() == 299
    assert written() - before <= 2
