"""Removal of long passages that repeat, by recompression.

Words are named by hashes. Runs of one word, then in each round pairs of
neighbouring symbols, get a new name that depends on what they hold alone: a
symbol's class in a round (first or second of a pair) is a bit of its name. So
equal passages break up into equal symbols everywhere but near their ends, and
every task gives the same names without a lookup. Each symbol carries the range
of words that settled it.

A window can only repeat if every symbol settled inside it does. That leaves few
windows, which are then compared exactly, by a 96-bit hash of their words. One
aggregate finds the row where each of them comes first; that row alone keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import put_back, set_aside, stored, table, text_of, with_fields, without
from tailrisk.llm.membership import broadcast_members, may_contain
from tailrisk.llm.words import PIECE_BYTES, hash_words, mix, text_batches, window_hashes

ROUNDS = 3
FAR = 1 << 40


def symbols(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """The names of the last round's symbols, with the first word and the word
    behind the last that settled each. ``text`` numbers the words' texts."""
    if not len(words):
        return words, text, text
    new = np.concatenate(([True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(words))
    name, text = mix(words[first] + mix((last - first).astype(np.uint64))), text[first]
    apart = text[1:] != text[:-1]
    # A run is settled by its neighbours; a text's end settles nothing inside it.
    low = first - np.concatenate(([FAR], np.where(apart, FAR, 1)))
    high = last + np.append(np.where(apart, FAR, 1), FAR)
    for round_ in range(rounds):
        second = (name >> np.uint64(round_ + 7)) & np.uint64(1) == 1
        apart = text[1:] != text[:-1]
        pair = np.append(~second[:-1] & second[1:] & ~apart, False)
        paired = pair | np.concatenate(([False], pair[:-1]))
        before = np.concatenate(([-FAR], np.where(apart, -FAR, low[:-1])))
        after = np.append(np.where(apart, FAR, high[1:]), FAR)
        low_, high_ = low.copy(), high.copy()
        alone = ~paired & second
        low_[alone] = np.minimum(low, before)[alone]
        alone = ~paired & ~second
        high_[alone] = np.maximum(high, after)[alone]
        at = np.flatnonzero(pair)
        name = name.copy()
        name[at] = mix(name[at] * np.uint64(3) + name[at + 1])
        low_[at], high_[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        keep = ~np.concatenate(([False], pair[:-1]))
        name, text, low, high = name[keep], text[keep], low_[keep], high_[keep]
    return name, low, high


def _window_hashes(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every window inside one text, and where it starts."""
    one, two = window_hashes(words, size), window_hashes(words, size, 0xD6E8FEB86659FD93)
    at = np.flatnonzero(text[:len(one)] == text[size - 1:]) if len(one) else np.zeros(0, np.int64)
    return one[at], two[at] >> np.uint64(32), at


def _settled(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Every other symbol by name, of those that a window can hold."""
    name, low, high = symbols(words, text)
    keep = (high - low <= size) & (name & np.uint64(1) == 0)
    return name[keep], low[keep], high[keep]


def drop_repeated_passages(docs: DataFrame, words: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Removes each word in a window of ``words`` words that also starts
    earlier: in a row with a smaller id, or before in the same text.

    Adds ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space. Windows are judged on the input. A null or empty text has no words.
    Rows without an id come last, in the order of a hash of their text. Rows
    that share an id come at the same time: a passage that starts in them for the
    first time stays in each.
    """
    given = without(docs, "n_words", "n_removed", "kept")
    docs = set_aside(given, text, doc_id)
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_of(text)), 2)
    known = F.coalesce(F.col(doc_id).cast("long"), last)
    source = docs.select(known.alias("id"), F.col(text).alias("text"))

    def numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, bounds, _, _ = hash_words(texts, lower=False)
        return hashes, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, "text"):
            found = _settled(*numbered(texts)[:2], words)[0] >> np.uint64(32)
            found, counts = np.unique(found.astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(counts.astype(np.int32))], ["name", "n"])

    repeated = broadcast_members(
        stored(source.select("text").mapInArrow(names, "name int, n int").groupBy("name").agg(F.sum("n").alias("n"))
               .where("n > 1").select(F.shiftleft(F.col("name").cast("long"), 32).alias("name")), "passages"))

    def candidates(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """The windows that may be in other rows too, by two hashes and their
        first words, and which words start a window that is earlier in its text."""
        hashes, text_, bounds = numbered(texts)
        name, low, high = _settled(hashes, text_, words)
        new = ~may_contain(repeated.value, name & np.uint64(0xFFFFFFFF00000000))
        # A symbol found once rules out all windows that hold what settled it.
        ruled = np.zeros(len(hashes) + 2, dtype=np.int64)
        np.add.at(ruled, np.maximum(high[new] - words, 0), 1)
        np.add.at(ruled, low[new] + 1, -1)
        one, two, at = _window_hashes(hashes, text_, words)
        order = np.lexsort((one, text_[at]))
        same = (one[order[1:]] == one[order[:-1]]) & (text_[at[order[1:]]] == text_[at[order[:-1]]])
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][same]] = True
        left = (np.cumsum(ruled)[at] == 0) & ~again
        return one, two, at, left, again, text_, bounds

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", 4 * PIECE_BYTES):
            one, two, at, left, _, text_, _ = candidates(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[left].view(np.int64)), pa.array(two[left].astype(np.uint32).view(np.int32)),
                 batch.column(0).take(pa.array(text_[at[left]]))], ["a", "b", "id"])

    firsts = (source.mapInArrow(windows, "a long, b int, id long").groupBy("a", "b").agg(F.min("id").alias("_id"))
              .groupBy("_id").agg(F.collect_list("a").alias("_firsts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text, 4 * PIECE_BYTES):
            one, _, at, left, again, text_, bounds = candidates(texts)
            begins = again.copy()
            firsts_ = batch.column(batch.num_columns - 1)
            cuts = np.searchsorted(text_[at], np.arange(len(texts) + 1))
            for row, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                if left[low:high].any():
                    here = firsts_[row].values
                    here = np.zeros(0, np.uint64) if here is None else here.to_numpy().view(np.uint64)
                    begins[low:high] |= left[low:high] & ~np.isin(one[low:high], here)
            cover = np.zeros(len(text_) + 1, dtype=np.int64)
            np.add.at(cover, at[begins], 1)
            np.add.at(cover, at[begins] + words, -1)
            stays = np.cumsum(cover)[:-1] == 0
            kept = [b" ".join(w for w, stay in zip(t.split(), stays[low:high]) if stay).decode()
                    for t, low, high in zip(texts, bounds[:-1], bounds[1:])]
            gone = np.concatenate(([0], np.cumsum(~stays)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(np.diff(bounds)), pa.array(gone[bounds[1:]] - gone[bounds[:-1]]), pa.array(kept, pa.string())],
                [*batch.schema.names[:-2], "n_words", "n_removed", "kept"])

    return put_back(docs.withColumn("_id", known).join(firsts, "_id", "left")
                    .select(*docs.columns, "_id", "_firsts")
                    .mapInArrow(remove, with_fields(docs, "n_words long, n_removed long, kept string")), given)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a passage of twenty
    words from earlier on, and the hash of the others."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
