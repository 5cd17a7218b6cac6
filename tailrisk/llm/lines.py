"""Removal of lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import SPACES, digest, put_back, set_aside, stored, table, text_of, without
from tailrisk.llm.near_duplicates import near_duplicate_groups


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _by_group(held: DataFrame, docs: DataFrame, min_documents: int, text: str) -> DataFrame:
    """The lines that enough distinct texts hold, once for each group of near
    duplicates among those texts."""
    often = held.groupBy("_line").count().where(F.col("count") >= min_documents).select("_line")
    held = stored(held.join(often, "_line"), "lines")
    texts = stored(docs.select(digest(text_of(text)).alias("_text"), F.col(text).alias("text"))
                   .join(held.select("_text").distinct(), "_text", "left_semi").dropDuplicates(["_text"]), "lines")
    groups = near_duplicate_groups(texts, doc_id="_text").select("_text", "component_id")
    return held.join(groups, "_text").select("_line", "component_id").distinct()


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      text: str = "text", copies_once: bool = False) -> DataFrame:
    """Drops every line whose key is found in at least ``min_documents`` rows.

    Adds ``n_lines`` (before), ``n_dropped`` and ``kept`` (the other lines in
    their order, joined by a line feed). A null or empty text is one empty
    line; keys shorter than ``min_chars`` code points are never dropped.
    Repeated rows count as documents of their own; a line that repeats inside
    one document counts once. With ``copies_once``, a group of near duplicates
    counts as one document, so copies do not vote out each other's lines.

    Only line hashes are exploded and counted. The decisions return as one
    array of flags per distinct text, in line order.
    """
    given = without(docs, "n_lines", "n_dropped", "kept")
    docs = set_aside(given, text)
    lines = F.split(text_of(text), "\n", -1)
    hashes = stored(docs.select(
        digest(text_of(text)).alias("_text"),
        F.transform(F.transform(lines, line_key), lambda key: F.when(
            F.length(key) >= max(min_chars, 1), digest(key))).alias("_lines")), "lines")
    held = hashes.select("_text", F.explode(F.array_distinct("_lines")).alias("_line")).where("_line is not null")
    if copies_once:
        held = _by_group(held.distinct(), docs, min_documents, text)
    common = (held.groupBy("_line").count()
              .where(F.col("count") >= min_documents).select("_line", F.lit(True).alias("_common")))
    flags = (hashes.select("_text", F.posexplode("_lines").alias("_at", "_line"))
             .join(common, "_line", "left")
             .groupBy("_text").agg(F.array_sort(F.collect_set(
                 F.struct("_at", F.coalesce("_common", F.lit(False)).alias("drop")))).alias("_flags")))
    kept = F.array_join(F.zip_with(lines, "_flags", lambda line, flag: F.when(~flag["drop"], line)), "\n")
    found = (docs.withColumn("_text", digest(text_of(text))).join(flags, "_text")
             .withColumn("n_lines", F.size("_flags").cast("long"))
             .withColumn("n_dropped", F.size(F.filter("_flags", lambda flag: flag["drop"])).cast("long"))
             .withColumn("kept", kept).drop("_text", "_flags"))
    return put_back(found, given)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents share,
    and the hash of the text without those."""
    return drop_common_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
