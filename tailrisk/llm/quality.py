"""Text quality from a document's own looks and from the site it comes from.

A classifier of surface features gives each document's evidence. Sites and
their sections get a prior: the mean of their documents' evidence, shrunk
towards the level above (empirical Bayes) the more the fewer documents they
have. A document's posterior joins both, so a site's record decides where the
text itself does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import stored, table, with_fields, without
from tailrisk.llm.toxicity import held_out
from tailrisk.llm.words import hash_words, text_batches

BINS = 12
MOST_EXAMPLES = 5_000  # of each label

_KIND = np.full(256, 3)  # letters and bytes of longer characters
_KIND[:0x80] = 0         # marks
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 4
_KIND[ord("0"):ord("9") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("a"):ord("z") + 1] = 3


def looks(texts: list[bytes]) -> np.ndarray:
    """Surface features by text: shares of marks, digits, capitals and white
    space, length, words, word length, distinct words, repeated neighbours,
    lines and distinct lines."""
    words, bounds, first, last = hash_words(texts)
    out = np.zeros((len(texts), 11))
    for number, (text, low, high) in enumerate(zip(texts, bounds[:-1], bounds[1:])):
        if low == high:
            continue
        kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=5)
        own, lines = words[low:high], text.split(b"\n")
        out[number] = (*(kinds[[0, 1, 2, 4]] / len(text)), np.log(len(text)), np.log(len(own)),
                       (last[low:high] - first[low:high]).mean(), len(np.unique(own)) / len(own) ** 0.8,
                       (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, np.log(len(lines)), len(set(lines)) / len(lines))
    return out


@dataclass
class Classifier:
    edges: np.ndarray    # of each feature's bins
    weights: np.ndarray  # by feature and bin
    bias: float

    def _bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, values.T)], axis=1)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Log odds for good against bad, without any prior."""
        bins = self._bins(looks(texts))
        return self.weights[np.arange(bins.shape[1]), bins].sum(axis=1) + self.bias


def train(texts: list[bytes], good: np.ndarray, steps: int = 400) -> Classifier:
    """Logistic regression over binned features, both labels weighing alike.
    Without examples of both labels there is no evidence either way."""
    values = looks(texts) if texts else np.zeros((1, 11))
    found = Classifier(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T, np.zeros((values.shape[1], BINS)), 0.0)
    if len(set(good.tolist())) < 2:
        return found
    bins = found._bins(values)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    for _ in range(steps):
        logits = found.weights[np.arange(bins.shape[1]), bins].sum(axis=1) + found.bias
        error = (1 / (1 + np.exp(-logits)) - good) * weight
        for feature, column in enumerate(bins.T):
            found.weights[feature] -= 2 * np.bincount(column, error, BINS) + 1e-3 * found.weights[feature]
        found.bias -= error.sum()
    return found


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES, text: str = "text",
        doc_id: str = "doc_id", label: str = "quality") -> Classifier:
    """A classifier from at most ``most_examples`` labelled rows of each label,
    picked by a hash of their id."""
    chosen = [labels.where(F.col(label) == value).orderBy(F.xxhash64(F.lit(6), F.col(doc_id)), doc_id)
              .limit(most_examples).select(doc_id, F.col(label).alias("_good")) for value in (0, 1)]
    rows = (docs.select(doc_id, F.col(text).alias("_text")).join(chosen[0].union(chosen[1]), doc_id)
            .where("_text is not null").orderBy(doc_id).toPandas())
    return train([t.encode() for t in rows["_text"]], rows["_good"].to_numpy(np.int64))


def _posterior(log_odds: Column, prior: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds) * (1 - prior) / prior)


def score_quality(docs: DataFrame, classifier: Classifier, levels: Sequence[str] = ("source", "lang"),
                  text: str = "text") -> DataFrame:
    """Adds ``evidence`` (log odds of the text alone), ``site_prior`` and
    ``quality_score`` (0 to 1). ``levels`` names the columns of the site and of
    its sections, outermost first; a null in them is a value like any other.

    Each level's shrinkage is the number of documents at which its groups'
    spread is as large as chance, found from the groups themselves.
    """
    docs = without(docs, "evidence", "site_prior", "quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.evidence(texts))],
                                             [*batch.schema.names, "evidence"])

    judged = stored(docs.mapInArrow(judge, with_fields(docs, "evidence double")), "quality")
    good = 1 / (1 + F.exp(-F.col("evidence")))
    groups = judged.groupBy(*levels).agg(F.sum(good).alias("_good"), F.count("*").alias("_all"))
    total = groups.agg(F.sum("_good"), F.sum("_all")).first()
    prior = F.lit(min(0.99, max(0.01, (total[0] or 0.5) / (total[1] or 1))))
    priors = docs.sparkSession.range(1).select(prior.alias("_prior"))
    for depth in range(1, len(levels) + 1):
        own = groups.groupBy(*levels[:depth]).agg(F.sum("_good").alias("_good"), F.sum("_all").alias("_all"))
        if depth == 1:
            own = own.withColumn("_above", prior)
        else:
            same = [F.col(f"own.{c}").eqNullSafe(F.col(f"above.{c}")) for c in levels[:depth - 1]]
            own = (own.alias("own").join(priors.alias("above"), same)
                   .select("own.*", F.col("above._prior").alias("_above")))
        spread = own.agg(F.sum("_all"), F.sum(F.col("_all") * F.pow(F.col("_good") / F.col("_all") - F.col("_above"), 2)),
                         F.sum(F.col("_above") * (1 - F.col("_above"))), F.sum(F.col("_all") * F.col("_above") * (1 - F.col("_above")))).first()
        beyond = max(1e-6, (spread[1] or 0) - (spread[2] or 0))
        strength = F.lit(min(1e6, max(1.0, (spread[3] or 0) / beyond)))
        priors = own.select(*levels[:depth], ((F.col("_good") + strength * F.col("_above")) / (F.col("_all") + strength)).alias("_prior"))
    same = [F.col(f"judged.{c}").eqNullSafe(F.col(f"site.{c}")) for c in levels]
    return (judged.alias("judged").join(priors.alias("site"), same)
            .select("judged.*", F.col("site._prior").alias("site_prior"))
            .withColumn("quality_score", _posterior(F.col("evidence"), F.col("site_prior"))))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is good text, and whether to keep
    it. One label in five is kept from training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = score_quality(docs.select("doc_id", "source", "lang", "text"), fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "evidence", "site_prior",
                         F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
