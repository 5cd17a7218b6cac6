"""Language identification by character models (interpolated Kneser-Ney).

Four-character runs are counted over all labelled documents. Each language's
model keeps them, and the continuation counts of its lower orders, in sorted
arrays. A text gets the language whose model has the lowest cross-entropy per
character; one that even this model finds unlikely is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import stored, table, with_fields, without
from tailrisk.llm.toxicity import held_out
from tailrisk.llm.words import PIECE_BYTES, text_batches

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character run that ends in each character, 16 bits for each,
    and where each text's runs begin (one more entry at the end). Letters are
    in lower case; anything else between letters counts as one space."""
    lower = [text.decode(errors="replace").lower() for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), dtype=np.uint32)
    text = np.repeat(np.arange(len(lower)), [len(t) for t in lower])
    letter = _letters()[codes]
    begins = np.concatenate(([True], text[1:] != text[:-1])) if len(text) else letter
    keep = letter | (np.concatenate(([False], letter[:-1])) & ~begins)
    codes, text = np.where(letter, codes & 0xFFFF, 32)[keep].astype(np.uint64), text[keep]
    bounds = np.searchsorted(text, np.arange(len(lower) + 1))
    place = np.arange(len(codes)) - bounds[text]
    out = codes.copy()
    for back in range(1, ORDER):
        before = np.full(len(codes), 32, dtype=np.uint64)
        before[back:] = codes[:-back]
        out |= np.where(place >= back, before, np.uint64(32)) << np.uint64(16 * back)
    return out, bounds


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


@dataclass
class CharacterModel:
    """Per order: sorted runs with counts, and sorted contexts with the sum of
    those counts and the number of runs."""

    levels: list[tuple[np.ndarray, ...]]

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        levels, order = [], np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        for length in range(ORDER, 0, -1):
            contexts, first, kinds = np.unique(grams >> np.uint64(16), return_index=True, return_counts=True)
            levels.append((grams, counts, contexts, np.add.reduceat(counts, first), kinds))
            if length > 1:  # shorter runs count by how many characters precede them
                grams, kinds = np.unique(grams & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)
                counts = kinds.astype(np.float64)
        return cls(levels)

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Bits of each run's last character after the others."""
        share = np.full(len(grams), 1 / 0x10000)
        for length, (known, counts, contexts, totals, kinds) in zip(range(1, ORDER + 1), reversed(self.levels)):
            own = grams & np.uint64((1 << 16 * length) - 1)
            total = _find(contexts, own >> np.uint64(16), totals)
            seen = np.maximum(_find(known, own, counts) - DISCOUNT, 0)
            other = DISCOUNT * _find(contexts, own >> np.uint64(16), kinds)
            share = np.where(total > 0, (seen + other * share) / np.maximum(total, 1), share)
        return -np.log2(share)


@dataclass
class Languages:
    names: list[str]
    models: list[CharacterModel]
    limits: np.ndarray

    def entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by text and language, and the characters."""
        grams, bounds = runs(texts)
        count = np.diff(bounds)
        distinct, at = np.unique(grams, return_inverse=True)
        bits = np.full((len(texts), len(self.names)), 16.0)
        filled = np.flatnonzero(count)
        if len(filled):
            for number, model in enumerate(self.models):
                bits[filled, number] = np.add.reduceat(model.surprise(distinct)[at], bounds[filled]) / count[filled]
        return bits, count


def fit(docs: DataFrame, text: str = "text", language: str = "lang", deviations: float = 4.0) -> Languages:
    """Models of all languages among the rows with a text and a language. They
    keep every run, and must fit into the memory of the driver and each task.

    A language's limit for rejection lies ``deviations`` standard deviations
    above the mean bits per character of all its labelled texts."""
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            names = np.array(batch.column(0).to_pylist())
            for name in np.unique(names):
                grams, counts = np.unique(runs([texts[i] for i in np.flatnonzero(names == name)])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(grams)), pa.array(grams.view(np.int64)),
                                                  pa.array(counts)], ["language", "gram", "n"])

    grams = stored(known.mapInArrow(count, "language string, gram long, n long")
                   .groupBy("language", "gram").agg(F.sum("n").alias("n")), "languages")
    rows = grams.toArrow().to_pandas()
    names = sorted(rows["language"].unique())
    models = [CharacterModel.build(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy())
              for own in (rows[rows["language"] == name] for name in names)]
    found = Languages(names, models, np.full(len(names), np.inf))
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def own_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", 4 * PIECE_BYTES):
            labels = np.array(batch.column(0).to_pylist())
            for number, name in enumerate(shared.value.names):
                own = [texts[i] for i in np.flatnonzero(labels == name)]
                if own:
                    bits, count = Languages([name], [shared.value.models[number]], np.zeros(1)).entropies(own)
                    bits = bits[count > 0, 0]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(bits), pa.string()), pa.array(bits)],
                                                     ["language", "bits"])

    for name, mean, spread in (known.mapInArrow(own_bits, "language string, bits double").groupBy("language")
                               .agg(F.avg("bits"), F.stddev_pop("bits")).collect()):
        found.limits[names.index(name)] = mean + deviations * spread + 0.1
    return found


def identify(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Adds ``language``, ``confidence`` (0 to 1) and ``rejected``, true if the
    text is unlikely in its own language too. A null text and one without a
    letter is ``und``, with confidence 0."""
    docs = without(docs, "language", "confidence", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text, 4 * PIECE_BYTES):
            known = shared.value
            if not known.names:
                names, sure, odd = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            else:
                bits, count = known.entropies(texts)
                best = bits.argmin(axis=1)
                low = bits[np.arange(len(texts)), best]
                ahead = (bits - low[:, None]) * np.minimum(count, 64)[:, None]
                sure = np.where(count > 0, 1 / np.exp2(-ahead).sum(axis=1), 0)
                names = [known.names[i] if n else UNKNOWN for i, n in zip(best, count)]
                odd = (low > known.limits[best]) | (count == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(sure), pa.array(odd)],
                                             [*batch.schema.names, "language", "confidence", "rejected"])

    return docs.mapInArrow(score, with_fields(docs, "language string, confidence double, rejected boolean"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language as its text tells, and whether its label was
    kept from the models (one row in four)."""
    docs = table(spark, tables_dir, "documents")
    held = held_out(parts=4, part=2)
    return identify(docs.select("doc_id", "text"), fit(docs.where(~held))).select(
        "doc_id", held.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "rejected")
