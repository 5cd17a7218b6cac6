"""A convolutional classifier of toxic text, trained in numpy.

A word is the sum of two hashed embeddings, one of the word and one of its
first letters, so inflected forms share what they have in common. Filters over
one, two and three words are pooled by their maximum over the whole text, and a
logistic layer scores the result. A threshold for each language, set on
labelled text that the filters were not trained on, is mapped to a score of
0.5. The language is guessed from the words alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import table, with_fields, without
from tailrisk.llm.words import PIECE_BYTES, hash_words, text_batches

BUCKETS = 1 << 15
SIZE = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
STEM_BYTES = 4
PRIOR = 20.0    # examples in favour of a word meaning nothing
MOST_EXAMPLES = 3_000  # of each label


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and stems of all texts, and where each begins.
    Every text ends in empty words (bucket 0), so no filter crosses its end."""
    words, bounds, _, _ = hash_words(texts)
    stems = hash_words(texts, stem=STEM_BYTES)[0]
    pad = max(WIDTHS)
    firsts = bounds[:-1] + pad * np.arange(len(texts))
    place = np.arange(len(words)) + pad * np.repeat(np.arange(len(texts)), np.diff(bounds))
    out = np.zeros((len(words) + pad * len(texts), 2), dtype=np.int64)
    out[place, 0] = 1 + words % np.uint64(BUCKETS - 1)
    out[place, 1] = 1 + stems % np.uint64(BUCKETS - 1)
    return out, firsts


@dataclass
class Model:
    words: np.ndarray      # embeddings of words and of stems
    stems: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray  # log share of each word bucket, by language
    thresholds: np.ndarray

    def pooled(self, buckets: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Filter maxima by text, the embedded words, and all filter outputs."""
        inputs = self.words[buckets[:, 0]] + self.stems[buckets[:, 1]]
        outputs = []
        for width, weight in zip(WIDTHS, self.filters):
            out = inputs @ weight[0]
            for step in range(1, width):
                out[:-step] += inputs[step:] @ weight[step]
            outputs.append(out)
        return np.hstack([np.maximum.reduceat(out, firsts, axis=0) for out in outputs]), inputs, outputs

    def logits(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(buckets, firsts)[0], 0) @ self.weights + self.bias

    def language(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[buckets[:, 0]], firsts, axis=0).argmax(axis=1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        buckets, firsts = features(texts)
        logits = self.logits(buckets, firsts) - self.thresholds[self.language(buckets, firsts)]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that parts the labels with the fewest errors."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum((1 - toxic)[::-1])[::-1], [0]))
    ends = np.concatenate(([logits[0] - 2], logits, [logits[-1] + 2]))
    best = np.flatnonzero(errors == errors.min())
    cut = best[np.argmax(ends[best + 1] - ends[best])]
    return float((ends[cut] + ends[cut + 1]) / 2)


def _leaning(parts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, column: int) -> np.ndarray:
    """By bucket, how much likelier toxic examples hold it than others (log
    odds, shrunk to 0 for rare buckets)."""
    held = np.zeros((2, BUCKETS))
    for (buckets, _), label in zip(parts, toxic):
        held[label, np.unique(buckets[:, column])] += 1
    share = toxic.mean()
    return np.maximum(0, np.log((held[1] / share + PRIOR) / (held[0] / (1 - share) + PRIOR))).astype(np.float32)


def train(texts: list[bytes], toxic: np.ndarray, languages: np.ndarray, epochs: int = 5,
          seed: int = 3) -> Model:
    """Fits on four fifths of the examples and sets thresholds on the rest.
    Without examples of both labels every score is below 0.5."""
    # The first of each embedding's numbers starts from how the labels use the
    # word, and every filter starts by reading it.
    random = np.random.default_rng(seed)
    names, language = np.unique(languages, return_inverse=True)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    model = Model(draw(BUCKETS, SIZE) / 10, draw(BUCKETS, SIZE) / 10, [draw(w, SIZE, FILTERS) for w in WIDTHS],
                  np.abs(draw(len(WIDTHS) * FILTERS)),
                  0.0, np.zeros((BUCKETS, max(1, len(names))), np.float32), np.zeros(max(1, len(names))))
    model.words[0] = model.stems[0] = 0
    if len(set(toxic.tolist())) < 2:
        model.weights[:], model.bias = 0, -5.0
        return model
    parts = [features([text]) for text in texts]
    for number in range(len(names)):
        counts = np.full(BUCKETS, 0.1)
        for (buckets, _), own in zip(parts, language):
            if own == number:
                np.add.at(counts, buckets[:, 0], 1)
        model.languages[:, number] = np.log(counts / counts.sum())
    model.languages[0] = 0

    order = random.permutation(len(texts))
    held, fitted = order[::5], np.delete(order, np.s_[::5])
    for column, table_ in enumerate((model.words, model.stems)):
        table_[1:, 0] = _leaning([parts[i] for i in fitted], toxic[fitted], column)[1:]
    for weight in model.filters:
        weight[:, 0] += 1 / len(weight)
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    params = [model.words, model.stems, *model.filters, model.weights]
    squares = [np.full(p.shape, 1e-4, np.float32) for p in params]

    def update(number: int, grad: np.ndarray, rows: np.ndarray | slice = np.s_[:]) -> None:
        squares[number][rows] += grad * grad
        params[number][rows] -= 0.02 * grad / np.sqrt(squares[number][rows])

    for _ in range(epochs):
        for start in range(0, len(fitted), 16):
            batch = random.permutation(fitted)[:16] if start + 16 > len(fitted) else fitted[start:start + 16]
            buckets = np.concatenate([parts[i][0] for i in batch])
            firsts = np.cumsum([0, *(len(parts[i][0]) for i in batch)])
            pooled, inputs, outputs = model.pooled(buckets, firsts[:-1])
            active = np.maximum(pooled, 0)
            logits = active @ model.weights + model.bias
            error = (1 / (1 + np.exp(-logits)) - toxic[batch]) * balance[batch] / len(batch)
            error = error.astype(np.float32)
            back = error[:, None] * model.weights * (pooled > 0)
            moved: dict[int, np.ndarray] = {}
            for number, (width, out) in enumerate(zip(WIDTHS, outputs)):
                grad = np.zeros_like(model.filters[number])
                for text in range(len(batch)):
                    top = firsts[text] + out[firsts[text]:firsts[text + 1]].argmax(axis=0)
                    own = back[text, number * FILTERS:(number + 1) * FILTERS]
                    for one in np.flatnonzero(own):
                        for step in range(min(width, len(inputs) - top[one])):
                            grad[step, :, one] += own[one] * inputs[top[one] + step]
                            at = int(top[one] + step)
                            moved[at] = moved.get(at, 0) + own[one] * model.filters[number][step, :, one]
                update(2 + number, grad)
            update(2 + len(WIDTHS), active.T @ error)
            model.bias -= 0.3 * float(error.sum())
            if moved:
                at, grads = np.fromiter(moved, np.int64), np.array(list(moved.values()), np.float32)
                for number in (0, 1):
                    rows, inverse = np.unique(buckets[at, number], return_inverse=True)
                    total = np.zeros((len(rows), SIZE), np.float32)
                    np.add.at(total, inverse, grads)
                    update(number, total[rows > 0], rows[rows > 0])
        random.shuffle(fitted)
    logits = np.array([model.logits(*parts[i])[0] for i in held])
    guess = np.array([model.language(*parts[i])[0] for i in held])
    whole = _threshold(logits, toxic[held])
    for number in range(len(names)):
        own = guess == number
        enough = min(toxic[held][own].sum(), (1 - toxic[held][own]).sum()) >= 10
        model.thresholds[number] = _threshold(logits[own], toxic[held][own]) if enough else whole
    return model


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES, text: str = "text",
        doc_id: str = "doc_id", label: str = "toxic", language: str = "lang") -> Model:
    """A model from at most ``most_examples`` labelled rows of each label,
    picked by a hash of their id. Rows without a label or text are not used."""
    chosen = [labels.where(F.col(label) == value).orderBy(F.xxhash64(F.lit(5), F.col(doc_id)), doc_id)
              .limit(most_examples).select(doc_id, F.col(label).alias("_toxic")) for value in (0, 1)]
    rows = (docs.select(doc_id, F.col(text).alias("_text"), F.coalesce(language, F.lit("")).alias("_language"))
            .join(chosen[0].union(chosen[1]), doc_id).where("_text is not null")
            .orderBy(doc_id).select("_text", "_toxic", "_language").toPandas())
    return train([t.encode() for t in rows["_text"]], rows["_toxic"].to_numpy(np.int64), rows["_language"].to_numpy(str))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).
    Null and empty texts are scored like any text without words."""
    docs = without(docs, "score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text, 2 * PIECE_BYTES):
            scores = shared.value.scores(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, with_fields(docs, "score double, predicted int"))


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was kept from
    training (one row in five)."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
