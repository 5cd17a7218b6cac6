"""Groups of near-duplicate documents: an exact Jaccard join of word shingles.

Two sets can only be similar if they share a token among the first few of each
in one common order (the prefix). That order puts tokens of a single document
first, which no other set can share: a document with enough of them is done.
Rare tokens follow, each an index key by itself, and frequent ones come last.
Only tokens with a low hash are counted; the rest come before the rare ones
that are known to be shared.
Where a short document's prefix runs into the frequent class, it is extended by
one token and pairs of frequent tokens become the keys. Long documents keep
single frequent tokens, as their pairs would grow with the square of the prefix.

Documents under one key are first compared by small bitmaps, which bound how far
two sets differ; pairs already tied together are skipped, and only spanning ties
leave a task. Small bitmaps say little of large sets, so the clusters that result
are split once more by bitmaps as long as each set. What is left is compared set by
set. Both comparisons take blocks of bounded size, each block pair in one task.
A cluster of many blocks is mostly one group of copies: its sets are first compared
within their block and with a few representatives, and only those that this leaves
outside the largest group have to meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import put_back, set_aside, stored, table, without
from tailrisk.llm.components import connected_components
from tailrisk.llm.membership import broadcast_members, may_contain
from tailrisk.llm.words import hash_words, mix, text_batches, window_hashes

FREQUENT = 32          # documents that make a token frequent
PAIRED_SHINGLES = 64   # sets up to this size index pairs of frequent tokens
BLOCK_SHINGLES = 200_000
BLOCK_BITMAPS = 2_000_000  # shingles whose long bitmaps one task compares
LIST_ROWS = 2_000      # documents of one key that one task compares
TASK_ROWS = 50_000
BITMAP_WORDS = 8
REPRESENTATIVES = 4    # sets of a large cluster that all others are compared with


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. Fewer words than a shingle
    has make one shingle; no word makes none."""
    hashes, bounds, _, _ = hash_words(texts)
    windows = window_hashes(hashes, words)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(windows[first:last - words + 1])
        else:
            yield window_hashes(hashes[first:last], int(last - first)) if last > first else windows[:0]


def _node(shingles: np.ndarray) -> int:
    """Names a set by its contents, so equal sets are one node."""
    return int(mix(np.array([mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _needed(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def counted_below(percent: int) -> np.uint64:
    """Tokens with a hash below this are counted: three times as much of each
    set as its prefix takes, so that few prefixes hold shared tokens."""
    return np.uint64(min(1.0, 3 * (100 - percent) / 100 + 0.01) * (2 ** 64 - 2 ** 12))


def index_keys(shingles: np.ndarray, alone: np.ndarray, shared: np.ndarray, frequent: np.ndarray,
               percent: int) -> np.ndarray:
    """The keys under which a set is indexed; any two sets that are similar
    enough and differ have one in common. ``alone`` marks tokens known to be in
    no other document, ``shared`` those known to be in some, and ``frequent``
    those of the frequent class."""
    size = len(shingles)
    # How many of its tokens a similar set can lack, besides those it must lack.
    spare = size - _needed(size, percent) - int(alone.sum())
    if size < 2 or spare < 0:
        return shingles[:0]
    rare = np.concatenate([shingles[~shared & ~alone], shingles[shared & ~frequent]])
    often = shingles[frequent]
    keys = [rare[:spare + 1]]
    if len(rare) <= spare:
        if size > PAIRED_SHINGLES:
            keys.append(often[:spare + 1 - len(rare)])
        if size * percent <= PAIRED_SHINGLES * 100:
            some = often[:spare + 2 - len(rare)]
            one, other = np.triu_indices(len(some), 1)
            keys.append(mix(some[one]) + some[other])
    return np.concatenate(keys)


def bitmap(shingles: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it. Two sets
    differ by at least as many shingles as their bitmaps do by bits. ``words``
    is a power of two."""
    size = 64 * words
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with at least as many bits as the set has shingles."""
    return bitmap(shingles, 1 << max(0, (len(shingles) - 1).bit_length() - 6))


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmaps that the same sets have at a smaller length."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), bits.shape[1] // words, words), axis=1)


def tie_by_long_bitmaps(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Ties ``a``, ``b`` that join all nodes whose sizes and long bitmaps allow
    them to be similar, directly or through others."""
    rows = rows.drop_duplicates("node").sort_values("size", kind="stable")
    node, size = rows["node"].to_numpy(), rows["size"].to_numpy()
    lengths = rows["bits"].str.len().to_numpy() // 8
    widths, starts = np.unique(lengths, return_index=True)
    ends = np.append(starts[1:], len(rows))
    tables = [np.frombuffer(b"".join(rows["bits"].iloc[low:high]), np.uint64).reshape(high - low, width)
              for width, low, high in zip(widths, starts, ends)]
    label = np.arange(len(rows))
    for which, (width, low, high) in enumerate(zip(widths, starts, ends)):
        for later in range(which, len(widths)):
            # Sizes are in order, so the largest set here bounds all partners.
            first, last = starts[later], np.searchsorted(size, size[high - 1] * 100 // percent, side="right")
            others = _folded(tables[later][:max(0, min(last, ends[later]) - first)], width)
            for at in range(low, high if len(others) else low):
                begin = max(first, at + 1)
                end = min(first + len(others), int(np.searchsorted(size, size[at] * 100 // percent, side="right")))
                left = begin + np.flatnonzero(label[begin:end] != label[at])
                apart = np.bitwise_count(others[left - first] ^ tables[which][at - low]).sum(axis=1, dtype=np.int64)
                alike = left[apart * (100 + percent) <= (100 - percent) * (size[at] + size[left])]
                if len(alike):
                    joined = np.unique(np.append(label[alike], label[at]))
                    label[np.isin(label, joined)] = joined[0]
    return pd.DataFrame({"a": node, "b": node[label]})[label != np.arange(len(label))]


def tie_alike(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Spanning ties ``a``, ``b`` between the nodes that share a key and whose
    sizes and bitmaps allow them to be similar."""
    rows = rows.sort_values(["key", "node"])
    key, size = rows["key"].to_numpy(), rows["size"].to_numpy()
    bits = rows[[f"b{i}" for i in range(BITMAP_WORDS)]].to_numpy().view(np.uint64)
    nodes, at = np.unique(rows["node"].to_numpy(), return_inverse=True)
    root, ties = np.arange(len(nodes)), []
    left = np.flatnonzero(key[:-1] == key[1:])
    step = 1
    while len(left):
        open_ = left[root[at[left]] != root[at[left + step]]]
        other = open_ + step
        apart = np.bitwise_count(bits[open_] ^ bits[other]).sum(axis=1, dtype=np.int64)
        small, large = np.minimum(size[open_], size[other]), np.maximum(size[open_], size[other])
        alike = (apart * (100 + percent) <= (100 - percent) * (small + large)) & (100 * small >= percent * large)
        for one, two in {*zip(at[open_[alike]].tolist(), at[other[alike]].tolist())}:
            while root[one] != one:
                one = root[one]
            while root[two] != two:
                two = root[two]
            if one != two:
                root[max(one, two)] = min(one, two)
                ties.append((nodes[one], nodes[two]))
        while (root[root] != root).any():
            root = root[root]
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
    return pd.DataFrame(ties, columns=["a", "b"], dtype=np.int64)


def _similar(one: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets are similar; ``one`` holds the set of each token."""
    order = np.argsort(tokens, kind="stable")
    tokens, one = tokens[order], one[order]
    fresh = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, one = column[shared], one[shared]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    column = np.unique(column, return_inverse=True)[1]
    width = max(256, 4_000_000 // len(sizes))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sizes), width), dtype=np.float32)
        held[one[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _other_parts(part: Column, parts: Column) -> Column:
    """The parts that a row of ``part`` is compared with: all others, which
    covers its own too, or itself if there is only one."""
    return F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: other != part))


def _whole(clusters: DataFrame) -> DataFrame:
    """The ``node`` and ``root`` of components, with a row for each root too."""
    return clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct())


def _blocks(clusters: DataFrame, nodes: DataFrame, limit: int) -> DataFrame:
    """The clusters' nodes, and in how many ``blocks`` of about ``limit``
    shingles each cluster is compared."""
    members = stored(clusters.join(nodes, "node"), "near-duplicates")
    return members.join(members.groupBy("root").agg(F.ceil(F.sum("size") / limit).alias("blocks")), "root")


def _block_pairs(members: DataFrame) -> GroupedData:
    """Groups the members so that any two of a cluster meet in some group."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (members.select("*", F.explode(_other_parts(block, F.col("blocks"))).alias("other"))
            .groupBy("root", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high")))


def _with_representatives(sets: DataFrame) -> DataFrame:
    """The sets by ``root`` and ``block``, with a few of each cluster in all its blocks."""
    picked = sets.where("blocks > 1").groupBy("root").agg(F.array(*[
        F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(REPRESENTATIVES)]).alias("picked"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    everywhere = F.coalesce(F.array_contains("picked", F.col("node")), F.lit(False))
    return sets.join(picked, "root", "left").select(
        "root", "node", "shingles", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                              .otherwise(F.array(own))).alias("block"))


def _unsettled_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of large clusters by ``root``, ``some`` and ``block``, so that each one
    outside its cluster's largest group so far meets every other."""
    placed = sets.drop("shingles").where("blocks > 1").join(
        groups.select("node", F.col("root").alias("group")), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    sizes = placed.groupBy("root", "group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    largest = sizes.groupBy("root").agg(F.max_by("group", F.struct("rows", "group")).alias("largest"),
                                        (F.sum("size") - F.max_by("size", F.struct("rows", "group"))).alias("outside"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("outside") / BLOCK_SHINGLES))
    open_ = placed.join(largest.where("outside > 0"), "root").select(
        "node", (F.col("group") != F.col("largest")).alias("is_outside"), parts.alias("parts"))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    part, block = (F.pmod(F.xxhash64("node"), F.col(count)) for count in ("parts", "blocks"))
    # An outsider stands in one part, with every block, and in one block, with every part.
    across = F.transform(every("parts"), lambda p: F.struct(p.alias("some"), block.alias("block")))
    along = F.transform(every("blocks"), lambda b: F.struct(part.alias("some"), b.alias("block")))
    return sets.where("blocks > 1").join(open_, "node").select("root", "node", "shingles", F.explode(
        F.when(F.col("is_outside"), F.array_union(across, along)).otherwise(across)).alias("_at")).select(
        "root", "node", "shingles", "_at.*")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row: the
    smallest id that its document reaches by links. Two documents are linked
    if their shingle sets share at least ``percent`` of their union.

    A text without words is linked with nothing. A row without an id gets the
    smallest id of its group, or null if the group has none; rows that share an
    id are documents of their own with the same name.
    """
    # The place finds a text again, also that of a row without an id.
    place = F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), F.col(text)))
    source = docs.select(F.col(doc_id).alias("id"), place.alias("place"), F.col(text).alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            sets = list(shingle_sets(texts, words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([long_bitmap(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["id", "place", "size", "node", "bits"])

    below, top = counted_below(percent), np.uint64(0xFFFFFFFFFFFF0000)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, "text"):
            found = np.concatenate([s[:np.searchsorted(s, below)] for s in shingle_sets(texts, words)])
            # 48 bits tell a hundred billion tokens apart, and are less to move than all.
            found, counts = np.unique(found >> np.uint64(16), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts.astype(np.int32))],
                                             ["token", "n"])

    id_type = source.schema["id"].dataType.simpleString()
    sized = stored(source.mapInArrow(sizes, f"id {id_type}, place long, size long, node long, bits binary"), "near-duplicates")
    counts = stored(source.select("text").mapInArrow(tokens, "token long, n int")
                    .groupBy("token").agg(F.sum("n").alias("n")).where("n > 1")
                    .select(F.shiftleft("token", 16).alias("token"), "n"), "near-duplicates")
    shared = broadcast_members(counts.select("token"))
    frequent = broadcast_members(counts.where(F.col("n") >= FREQUENT).select("token"))

    columns = ["key", "node", "size", *(f"b{i}" for i in range(BITMAP_WORDS))]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, "text"):
            found, named = [np.zeros(0, np.uint64)], [np.zeros((0, len(columns) - 1), np.int64)]
            for s in shingle_sets(texts, words):
                known, some = s < below, may_contain(shared.value, s & top)
                own = index_keys(s, known & ~some, known & some,
                                 known & some & may_contain(frequent.value, s & top), percent)
                if len(own):
                    found.append(own)
                    named.append(np.tile(np.concatenate(([_node(s), len(s)], bitmap(s))), (len(own), 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), *map(pa.array, np.concatenate(named).T.copy())], columns)

    indexed = stored(source.select("text").mapInArrow(keys, ", ".join(f"{c} long" for c in columns)).distinct(),
                     "near-duplicates")
    lists = stored(indexed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "near-duplicates")
    tasks = 1 + (lists.agg(F.sum("rows")).first()[0] or 0) // TASK_ROWS
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    parted = (indexed.join(lists.select("key", F.ceil(F.col("rows") / LIST_ROWS).alias("parts")), "key")
              .withColumn("other", F.explode(_other_parts(part, F.col("parts"))))
              .withColumn("task", F.when(F.col("parts") == 1, F.pmod("key", F.lit(tasks))).otherwise(
                  F.xxhash64("key", F.least(part, "other"), F.greatest(part, "other")))))
    clusters = connected_components(
        parted.select("task", *columns).groupBy("task")
        .applyInPandas(lambda _, rows: tie_alike(rows, percent), "a long, b long"))
    nodes = sized.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.min("place").alias("place"), F.max("size").alias("size"), F.max("bits").alias("bits"))
    coarse = _blocks(_whole(clusters), nodes, BLOCK_BITMAPS)
    clusters = connected_components(
        _block_pairs(coarse.select("node", "root", "blocks", "size", "bits"))
        .applyInPandas(lambda _, rows: tie_by_long_bitmaps(rows, percent), "a long, b long"))
    members = _blocks(_whole(clusters), nodes.select("node", "place", "size"), BLOCK_SHINGLES)

    wanted = broadcast_members(members.select("place"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few documents are in a cluster: the others' texts stay where they are.
        few = (batch.filter(pa.array(may_contain(wanted.value, np.array(batch.column(0))))) for batch in batches)
        for batch, texts in text_batches((batch for batch in few if len(batch)), "text"):
            sets = list(shingle_sets(texts, words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["place", "node", "shingles"])

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        count = np.array([len(s) for s in sets])
        linked = _similar(np.repeat(np.arange(len(sets)), count), count, np.concatenate(sets), percent)
        label, before = np.arange(len(sets)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label[None, :], len(sets)).min(axis=1)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[label]})[label != np.arange(len(sets))]

    # Rows that share an id share a place too, but not the node.
    sets = stored(source.select("place", "text").mapInArrow(with_sets, "place long, node long, shingles binary")
                  .join(members, ["place", "node"]).select("node", "root", "blocks", "size", "shingles"), "near-duplicates")
    tied = lambda grouped: grouped.applyInPandas(lambda _, group: links(group), "a long, b long")
    near = stored(tied(_with_representatives(sets).groupBy("root", "block")), "near-duplicates")
    rest = tied(_unsettled_pairs(sets, connected_components(near)).groupBy("root", "some", "block"))
    groups = connected_components(near.union(rest))
    named = (nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (sized.join(named.join(smallest, "root").select("node", "component_id"), "node", "left")
            .select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the smallest id among its near duplicates, at four-word
    shingles that agree to 85 percent."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), words=4, percent=85)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keeps, of each group, the document with the smallest id. Rows that
    share an id stay or go together; rows without an id stay."""
    groups = near_duplicate_groups(docs, words, percent, text, doc_id)
    later = groups.where(F.col("component_id") < F.col(doc_id)).select(F.col(doc_id).alias("_later")).distinct()
    return put_back(set_aside(docs, doc_id).join(later, F.col(doc_id) == F.col("_later"), "left_anti"), docs)
