"""Ranked search for the documents that share the most telling terms with an item.

Documents stay where they are: each task indexes some thousands of them at a time
and keeps only the best of each item. In such an index every term has the list of its
documents with their scores, and a table that gives the greatest score in any range of
the list. The greatest scores of an item's terms, added up, bound what any document of
a range can reach. So ranges are taken in the order of their bounds, split at the
document with the greatest score, and left alone once the bound falls below the best
documents found. The result is exact.

A term is a run of ASCII letters, digits and non-ASCII characters; A-Z equal a-z. A
null text has no terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from itertools import count
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.common import stored, table, text_of
from tailrisk.llm.words import text_batches

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BEST = 50
INDEX_POSTINGS = 1 << 20  # an index is closed when it has so many
SCAN_ROWS = 1 << 12     # ranges up to this many documents are scored one by one
BLOCK_CHARS = 1 << 24   # text of the items that are searched for together


def terms_of(text: str | None) -> list[bytes]:
    """The distinct terms of a text in a fixed order."""
    return sorted(set(TERM.findall((text or "").encode("utf-8", "replace").lower())))


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which of the vocabulary's terms it
    holds how often: ``terms`` and ``tfs``."""
    rows = documents.select("doc_id", text_of("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches, "text"):
            sizes, found = [], []
            for text in texts:
                ids = np.fromiter((vocabulary.get(m[0], -1) for m in TERM.finditer(text.lower())), dtype=np.int32)
                sizes.append(len(ids))
                found.append(np.unique(ids[ids >= 0], return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array([t for t, _ in found], pa.list_(pa.int32())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tfs"])

    return rows.mapInArrow(read, "doc_id long, n long, terms array<int>, tfs array<long>")


class Index:
    """The postings of some documents, with their ranges' greatest scores."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, scores: np.ndarray, size: int):
        keys = terms.astype(np.int64) * size + places
        order = np.argsort(keys)
        self.size, self.keys, self.scores = size, keys[order], scores[order]
        # tops[k][i] is where the greatest score of the 2**k postings from i on stands.
        # Ranges never leave a term's list, so one table serves all lists.
        self.tops = [np.arange(len(keys), dtype=np.int32)]
        longest = int(np.bincount(terms).max(initial=1))
        while 2 << len(self.tops) - 1 <= longest:
            last, step = self.tops[-1], 1 << len(self.tops) - 1
            self.tops.append(self.greater(last[:-step], last[step:]))

    def greater(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.scores[a] >= self.scores[b], a, b)

    def best_of(self, starts: np.ndarray, stops: np.ndarray) -> tuple[int, int]:
        """The sum of the greatest scores of some ranges, and the place of the document
        with the greatest of them."""
        total, top = 0, -1
        for start, stop in zip(starts.tolist(), stops.tolist()):
            if start < stop:
                level = (stop - start).bit_length() - 1
                row = self.tops[level]
                a, b = row[start], row[stop - (1 << level)]
                a = a if self.scores[a] >= self.scores[b] else b
                total += int(self.scores[a])
                top = a if top < 0 or self.scores[a] > self.scores[top] else top
        return total, int(self.keys[top] % self.size) if top >= 0 else -1

    def search(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], wanted: int) -> None:
        """Adds the documents that belong to the ``wanted`` best ones to the heap of
        (score, minus the id)."""
        def offer(score: int, place: int) -> None:
            entry = (score, -int(ids[place]))
            if len(best) < wanted:
                heappush(best, entry)
            elif entry > best[0]:
                heapreplace(best, entry)

        def needed() -> int:
            return best[0][0] if len(best) == wanted else 1

        lists = terms.astype(np.int64) * self.size
        ranges, serial = [], count()

        def add(first: int, last: int, starts: np.ndarray, stops: np.ndarray) -> None:
            bound, top = self.best_of(starts, stops)
            if bound >= needed():
                heappush(ranges, (-bound, next(serial), first, last, starts, stops, top))

        add(0, self.size, np.searchsorted(self.keys, lists), np.searchsorted(self.keys, lists + self.size))
        while ranges and -ranges[0][0] >= needed():
            _, _, first, last, starts, stops, top = heappop(ranges)
            if last - first <= SCAN_ROWS:
                totals = np.zeros(last - first, dtype=np.int64)
                for base, start, stop in zip((lists + first).tolist(), starts.tolist(), stops.tolist()):
                    totals[self.keys[start:stop] - base] += self.scores[start:stop]
                for place in np.flatnonzero(totals >= needed()).tolist():
                    offer(int(totals[place]), first + place)
                continue
            at = np.searchsorted(self.keys, lists + top)
            inside = (at < stops) & (self.keys[np.minimum(at, len(self.keys) - 1)] == lists + top)
            offer(int(self.scores[at[inside]].sum()), top)
            add(first, top, starts, at)
            add(top + 1, last, at + inside, stops)


def _index(batch: pa.Table, weights: np.ndarray, documents: int, length: int) -> tuple[Index, np.ndarray]:
    """An index of the documents, and their ids by place. Places are dealt at random, so
    that splitting halves a range on average, however the documents were sorted."""
    rows = len(batch)
    places = np.random.default_rng(0).permutation(rows)
    ids = np.empty(rows, dtype=np.int64)
    ids[places] = batch["doc_id"].to_numpy()
    lists = batch["terms"].combine_chunks()
    owner = np.repeat(np.arange(rows), np.array(lists.value_lengths()))
    terms = np.array(lists.flatten(), dtype=np.int64)
    tf = np.array(batch["tfs"].combine_chunks().flatten(), dtype=np.int64)
    long = 50 + 50 * batch["n"].to_numpy()[owner] * documents // length
    scores = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * long))
    some = scores > 0
    return Index(terms[some], places[owner[some]], scores[some], rows), ids


def _search_block(documents: DataFrame, items: list[tuple[int, list[bytes]]], wanted: int) -> DataFrame:
    """The best documents of each task for each item: ``item``, ``doc_id``, ``score``."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    counted = stored(count_terms(documents, vocabulary), "terms")
    totals = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_documents, length = totals[0], totals[1] or 1
    weights = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, df in held.collect():     # bounded by the text of the block's items
        weights[term] = floor(1000 * log((2 * n_documents + 2) / (2 * df + 1)))
    queries = [(item, np.array([vocabulary[t] for t in terms], dtype=np.int64)) for item, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item, _ in queries}

        def take(waiting: list[pa.RecordBatch]) -> None:
            index, ids = _index(pa.Table.from_batches(waiting), weights, n_documents, length)
            if len(index.keys):
                for item, terms in queries:
                    index.search(terms, ids, best[item], wanted)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(rows.column("terms").flatten()) for rows in waiting) >= INDEX_POSTINGS:
                take(waiting)
                waiting = []
        if waiting:
            take(waiting)
        rows = [(item, -minus_id, score) for item, heap in best.items() for score, minus_id in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.int64()) for values in (zip(*rows) if rows else ([], [], []))],
            ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, wanted: int = BEST,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``wanted`` best documents (``doc_id``, ``text``) for each item (``item_id``,
    ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``. Equal scores go by
    document id; a score of 0 is no match. Items that share an id are searched for
    once, by all their texts.

    Items are searched for in blocks of about ``block_chars`` characters, so neither the
    driver nor a task holds more of them; the documents are read once per block.
    """
    merged = stored(items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")), "items")
    blocks = 1 + (merged.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = None
    for block in range(blocks):
        rows = merged.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = documents.sparkSession.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {merged.schema['item_id'].dataType.simpleString()}")
        matches = _search_block(documents, [(i, terms_of(row.text)) for i, row in enumerate(rows)], wanted)
        matches = matches.join(names, "item").select("item_id", "doc_id", "score")
        found = matches if found is None else found.union(matches)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", place.alias("rank"), "doc_id", "score").where(F.col("rank") <= wanted)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by shared terms."""
    return best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
