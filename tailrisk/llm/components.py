"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.llm.common import stored

TASK_EDGES = 100_000


def _stars(root: dict[int, int], edges: Iterator[tuple[int, int]]) -> None:
    """Adds the edges to ``root``, which leads from each node to a smaller one
    of its component, and in the end to the smallest."""
    def top(node: int) -> int:
        while node in root:
            root[node] = root.get(root[node], root[node])
            node = root[node]
        return node

    for one, other in edges:
        one, other = top(one), top(other)
        if one != other:
            root[max(one, other)] = min(one, other)
    for node in root:
        root[node] = top(node)


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of the edges ``a``, ``b`` (longs) that is not a root itself.

    Each task first ties the nodes of its own edges, up to ``task_edges`` at a
    time, to the smallest that they reach there. That settles a graph of fewer
    edges. A larger one alternates between tying larger neighbours to the
    smallest one and tying smaller neighbours to it, until every component is a
    star. The edges stay in Spark; each step starts from written files.
    """
    tidy = lambda df: df.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    named = lambda df: df.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}
        star = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(root), pa.int64()), pa.array(list(root.values()), pa.int64())], ["a", "b"])
        for batch in batches:
            _stars(root, zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            if len(root) > task_edges:
                yield star()
                root.clear()
        yield star()

    current = stored(tidy(edges), "components")
    tasks = 1 + current.count() // task_edges
    current = stored(current.coalesce(tasks).mapInArrow(tie, "a long, b long"), "components")
    if tasks == 1:
        return named(current)
    seen = state(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        tied = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        tied = tied.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")
        current = stored(tidy(tied), "components")
        before, seen = seen, state(current)
        if seen == before:
            return named(current)
