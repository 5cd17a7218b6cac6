"""Benchmark items found in training text, also where they were edited.

Short word runs of the items are looked up in every document. Wherever a
document shares one with an item, the two are aligned (Smith-Waterman over
words), which scores copies with changed, missing or added words. Places that
hold too few of the item's words to reach the wanted score are left out first,
so common phrases cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import digest, put_back, set_aside, stored, table, text_of, without
from tailrisk.llm.membership import broadcast_members, may_contain
from tailrisk.llm.words import hash_words, text_batches, window_hashes

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1


def _seeds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word place and hash of every seed-long word run."""
    hashes, bounds, _, _ = hash_words(texts)
    runs = window_hashes(hashes, SEED_WORDS)
    number = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = number[:len(runs)] == number[SEED_WORDS - 1:] if len(runs) else np.zeros(0, bool)
    place = np.arange(len(number)) - bounds[number]
    return number[:len(runs)][inside], place[:len(runs)][inside], runs[inside]


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of a perfect score, and the place in
    ``words`` behind its end."""
    slope = np.arange(1, len(words) + 1) * -GAP
    above, best, end = np.zeros(len(words) + 1, dtype=np.int64), 0, 0
    for word in item:
        here = np.maximum(above[:-1] + np.where(words == word, MATCH, MISMATCH), above[1:] + GAP)
        here = np.maximum.accumulate(np.maximum(here, 0) + slope) - slope
        above = np.concatenate(([0], here))
        if here.max(initial=0) > best:
            best, end = int(here.max()), int(here.argmax()) + 1
    return best / (MATCH * max(1, len(item))), end


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.5, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold an item, without their text: one row for
    each item found, with ``item_id``, ``score`` (1 for an exact copy) and
    ``end_word``, the number of the document's words up to the copy's end.

    Items of fewer than three words, null texts and empty texts are never
    found. Repeated rows are reported each.
    """
    given = docs.select(F.col(text), *(F.col(f"`{c}`") for c in without(docs, text, "item_id", "score", "end_word").columns))
    docs = set_aside(given, text)
    kept = docs.columns[1:]
    known = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()

    def item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            number, place, runs = _seeds(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(number)).columns, pa.array(place), pa.array(runs.view(np.int64))],
                ["item", "text", "item_place", "seed"])

    id_type = known.schema["item"].dataType.simpleString()
    runs = stored(known.mapInArrow(item_runs, f"item {id_type}, text string, item_place long, seed long"), "leaks")
    wanted = broadcast_members(runs.select("seed").distinct())

    def document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            number, place, runs = _seeds(texts)
            hit = may_contain(wanted.value, runs)
            owner = batch.select(["a", "b"]).take(pa.array(number[hit]))
            yield pa.RecordBatch.from_arrays(
                [*owner.columns, pa.array(place[hit]), pa.array(runs[hit].view(np.int64))], ["a", "b", "place", "seed"])

    whole = docs.withColumn("_text", digest(text_of(text)))
    hits = stored(whole.select("_text.a", "_text.b", F.col(text).alias("text"))
                  .mapInArrow(document_runs, "a long, b long, place long, seed long"), "leaks")
    # Where the item would begin, in steps of 32 words.
    places = (hits.join(runs, "seed")
              .select("a", "b", "item", F.col("text").alias("item_text"),
                      F.floor((F.col("place") - F.col("item_place")) / 32).alias("step")).distinct()
              .groupBy("a", "b").agg(F.collect_list(F.struct("item", "item_text", "step")).alias("_places")))

    @F.pandas_udf(f"array<struct<item: {id_type}, score: double, end_word: long>>")
    def score(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for text, wanted in zip(texts, places):
            words, best = hash_words([text.encode()])[0], {}
            for place in wanted:
                item = hash_words([place["item_text"].encode()])[0]
                first = max(0, 32 * place["step"] - 16)
                part = words[first:32 * place["step"] + 64 + len(item) * 5 // 4]
                if np.isin(item, part).mean() < min_score:  # no alignment scores more than this share
                    continue
                share, end = align(item, part)
                if share >= max(min_score, best.get(place["item"], (0, 0))[0]):
                    best[place["item"]] = (share, first + end)
            out.append([{"item": k, "score": s, "end_word": e} for k, (s, e) in best.items()])
        return pd.Series(out)

    found = (whole.join(places.select(F.struct("a", "b").alias("_text"), "_places"), "_text")
             .select(*kept, F.explode(score(text_of(text), "_places")).alias("_leak"))
             .select(*kept, F.col("_leak.item").alias("item_id"), "_leak.score", "_leak.end_word"))
    return put_back(found, given)


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no item is found."""
    keyed = set_aside(docs, text).withColumn("_key", digest(text_of(text)))
    leaked = find_leaks(keyed.select("_key", text), items, text=text, **options).select("_key").distinct()
    return put_back(keyed.join(leaked, "_key", "left_anti").drop("_key"), docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and its score."""
    return find_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"),
                      table(spark, tables_dir, "benchmark"))
