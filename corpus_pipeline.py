"""From raw documents to a training mix, in stages that each write their result.

A stage is a function of (session, documents, tables folder). It gets all that
the stage before it kept and returns documents with the same columns; the last
one returns the mix, a row for each time a document is taken, with its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm import leaks, lines, mixture, near_duplicates, toxicity
from tailrisk.llm.common import put_back, set_aside, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes the documents that the classifier calls toxic."""
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    clean = toxicity.score_toxicity(set_aside(docs, "text"), model).where("predicted = 0")
    return put_back(clean.drop("score", "predicted"), docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that ten or more documents share, where near duplicates
    count as one: the next stage keeps one of them, with its lines. A document
    of nothing else is removed; one that had no text before stays."""
    found = lines.drop_common_lines(set_aside(docs, "text", "n_chars"), copies_once=True)
    cut = (found.where("n_dropped < n_lines")
           .withColumn("text", F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("text")))
           .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("kept").cast("long"))
                       .otherwise(F.col("n_chars"))))
    return put_back(cut.drop("n_lines", "n_dropped", "kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes the documents that hold a benchmark item, edited or not."""
    return leaks.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws the training mix at the sources' target weights."""
    return mixture.training_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a tables folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
