"""Mixing sources to target weights, over training shards.

Each source is cut into blocks of documents in a hashed, thus random, order.
A source that has to give more than it holds is passed several times; the
last pass takes its first blocks until the target is reached, and cuts the
document in which that happens. A splitting tree then deals each source's
exact number of blocks to the output shards: every node halves its shards and
draws the left half's share of each source from the multivariate
hypergeometric distribution. A shard's blocks are the next ones of each
source, so no two shards hold the same block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.common import WORD, put_back, set_aside, table, text_of, without

BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 16


def target_sizes(sizes: list[int], weights: list[float], share: float, repeats: float) -> list[float]:
    """Shares ``share`` times the total size by weight. A source gets at most
    ``repeats`` times its size; the excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size and weights[i] > 0}
    left = share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= repeats * sizes[i]}
        for i in full or open_:
            targets[i] = repeats * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        open_, left = open_ - full, left - sum(targets[i] for i in full)
    return targets


def shard_quotas(blocks: list[int], shards: int, shard: int, seed: int) -> tuple[list[int], list[int]]:
    """The number of each source's blocks that ``shard`` gets, and how many go
    to the shards before it. Each shard walks the tree from its root, so all
    agree on the draws of the nodes that they share."""
    have, before = np.array(blocks, dtype=np.int64), np.zeros(len(blocks), dtype=np.int64)
    first, last = 0, shards
    while last - first > 1:
        middle, total = (first + last) // 2, int(have.sum())
        draw = np.random.default_rng([seed, first, last])
        share = total * (middle - first) // (last - first)
        left = draw.multivariate_hypergeometric(have, share, method="marginals") if total else have
        if shard < middle:
            have, last = left, middle
        else:
            have, before, first = have - left, before + left, middle
    return have.tolist(), before.tolist()


def draw_documents(docs: DataFrame, weights: dict[str | None, float] | None = None,
                   share: float = 1.5, repeats: float = 2.0, block_words: int = BLOCK_WORDS,
                   seed: int = 7, source: str = "source", text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Each row with its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``draws``: one (shard, words) for each time the mix takes
    it, empty if it is not drawn.

    ``weights`` holds a weight for each source (missing: 0); by default the
    sources in code point order, null last, weigh 5, 2, 1, 5, 2, 1 and so on.
    Only the last draw of one document per source can be shorter than the
    document. Rows with the same id are drawn next to each other.

    The driver holds one row per source, as many as the weights themselves.
    """
    original = without(docs, "size", "source_size", "target", "draws")
    docs = set_aside(original, source, text, doc_id)
    sized = docs.withColumn("size", F.regexp_count(text_of(text), F.lit(WORD)).cast("long"))
    totals = {row[0]: row[1] for row in sized.groupBy(F.col(source)).agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    given = [(5, 2, 1)[i % 3] if weights is None else weights.get(name, 0) for i, name in enumerate(names)]
    targets = [round(t) for t in target_sizes(sizes, given, share, repeats)]
    exact = target_sizes(sizes, given, share, repeats)
    sources = docs.sparkSession.createDataFrame(
        [(name, i, size, max(1, math.ceil(size / block_words)), exact[i],
          targets[i] // size if size else 0, targets[i] % size if size else 0)
         for i, (name, size) in enumerate(zip(names, sizes))],
        "_name string, _source int, source_size long, _blocks long, target double, _passes long, _rest long")

    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    placed = (sized.join(F.broadcast(sources), F.col(source).eqNullSafe(F.col("_name")))
              .withColumn("_order", order)
              .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), F.col("_blocks"))))
    in_order = Window.partitionBy("_source").orderBy("_block")
    blocks = (placed.groupBy("_source", "_block", "_blocks", "_passes", "_rest").agg(F.sum("size").alias("_words"))
              .withColumn("_start", F.sum("_words").over(in_order) - F.col("_words"))
              .withColumn("_number", F.row_number().over(in_order) - 1)
              .withColumn("_held", F.count("*").over(Window.partitionBy("_source")))
              .withColumn("_times", F.col("_passes") + (F.col("_start") < F.col("_rest")).cast("long")))
    quota = {row[0]: row[1] for row in blocks.groupBy("_source").agg(F.sum("_times")).collect()}
    counts = [int(quota.get(i, 0)) for i in range(len(names))]
    shards = max(1, math.ceil(sum(counts) / SHARD_BLOCKS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                have, before = shard_quotas(counts, shards, int(shard), seed)
                yield pd.DataFrame({"_source": range(len(have)), "_first": before, "_count": have,
                                    "_shard": int(shard)}).query("_count > 0")

    dealt = (docs.sparkSession.range(shards)
             .mapInPandas(deal, "_source int, _first long, _count long, _shard long")
             .select("_source", "_shard", F.explode(F.expr("sequence(_first, _first + _count - 1)")).alias("_draw")))
    drawn = (blocks.where("_times > 0")
             .select("_source", "_block", "_start", F.posexplode(F.expr("sequence(1, _times)")).alias("_pass", "_"),
                     (F.col("_pass") * F.col("_held") + F.col("_number")).alias("_draw"))
             .join(dealt, ["_source", "_draw"])
             .groupBy("_source", "_block").agg(
                 F.min("_start").alias("_start"),
                 F.array_sort(F.collect_list(F.struct("_pass", "_shard"))).alias("_taken")))
    before = Window.partitionBy("_source", "_block").orderBy("_order", doc_id, "size")
    words = lambda draw: F.when(draw["_pass"] < F.col("_passes"), F.col("size")).otherwise(
        F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start") - F.col("_before"))))
    draws = F.filter(F.transform(F.coalesce("_taken", F.array().cast("array<struct<_pass:int,_shard:bigint>>")),
                                 lambda draw: F.struct(draw["_shard"].alias("shard"), words(draw).alias("words"))),
                     lambda draw: draw["words"] > 0)
    found = (placed.withColumn("_before", F.sum("size").over(
                 before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
             .join(drawn, ["_source", "_block"], "left").withColumn("draws", draws)
             .select(*docs.columns, "size", "source_size", "target", "draws"))
    return put_back(found, original)


def training_shards(docs: DataFrame, seed: int = 7, source: str = "source", text: str = "text",
                    doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix itself: a row for each draw, with its ``shard``; each shard's
    rows lie together in random order. A cut document keeps its first words."""
    given = without(docs, "shard")
    rows = (draw_documents(set_aside(given, source, text, doc_id), seed=seed, source=source, text=text, doc_id=doc_id, **options)
            .select("*", F.posexplode("draws").alias("_pass", "draw")))
    cut = F.array_join(F.slice(F.split(F.trim(text_of(text)), r"[\x20\x09-\x0D]+"), 1, F.col("draw.words").cast("int")), " ")
    mix = (rows.withColumn(text, F.when(F.col("draw.words") < F.col("size"), cut).otherwise(F.col(text)))
           .withColumn("shard", F.col("draw.shard")).drop("draws", "draw", "source_size", "target", "size")
           .repartition("shard").withColumn("_order", F.xxhash64(F.lit(seed + 2), F.col(doc_id), F.col("_pass")))
           .sortWithinPartitions("shard", "_order").drop("_order", "_pass"))
    return put_back(mix, given)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the mix takes, with its source's
    size and target, and the shards that it goes to."""
    return draw_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"]).alias("taken"),
        F.col("draws.shard").alias("shards"))
