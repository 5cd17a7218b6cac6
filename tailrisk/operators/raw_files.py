"""Typed rows from the whole text of delivered files.

Each field is judged by itself: a value of the wrong type is null and leaves its
neighbours as they are. Text that is not exactly one JSON object, such as a file
that was cut off, stays in ``unreadable_text``, so that nothing delivered is
lost. All functions take batch and streaming frames of ``source_file``,
``content`` and ``ingestion_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.functions.json_text import (drifted_fields, fields_as_json, json_document,
                                          json_fields, json_shapes, typed, typed_struct)


def _parsed_rate_files(files: DataFrame) -> DataFrame:
    return files.select("source_file", "ingestion_time", "content",
                        json_document(F.col("content"), "results").alias("doc"))


def rate_documents(files: DataFrame) -> DataFrame:
    """One typed document per file. ``results`` holds the bars in their order, an
    element that is no object as a null bar; it is null if it was no array."""
    ticker = F.col("doc.fields")["ticker"]
    return _parsed_rate_files(files).select(
        "source_file", "ingestion_time",
        typed(ticker, schemas.RATE_DOCUMENT["ticker"].dataType).alias("ticker"),
        F.transform("doc.items", lambda bar: typed_struct(bar, schemas.BAR)).alias("results"),
        F.when(F.col("doc").isNull(), F.col("content")).alias("unreadable_text"))


def _lines(files: DataFrame) -> DataFrame:
    """Every line that holds more than white space, with its place from 0."""
    lines = files.select("source_file", "ingestion_time",
                         F.posexplode(F.split("content", "\n")).alias("_place", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def position_lines(files: DataFrame) -> DataFrame:
    """One row per line that holds more than white space, with its number in the
    file (from 1, blank lines counted). Unknown fields and values of the wrong
    type are kept in ``rescued_data`` as they were delivered."""
    parsed = _lines(files).select("*", json_fields(F.col("line")).alias("fields"))
    fields = F.col("fields")
    declared = [f for f in schemas.POSITION_LINE.fields if f.name != "generated_at"]
    return parsed.select(
        "source_file", (F.col("_place") + 1).alias("line_number"), "ingestion_time",
        *[typed(fields[f.name], f.dataType).alias(f.name) for f in declared],
        fields_as_json(drifted_fields(fields, schemas.POSITION_LINE)).alias("rescued_data"),
        F.when(fields.isNull(), F.col("line")).alias("unreadable_text"))


def bar_drift(files: DataFrame) -> DataFrame:
    """One row per field inside a delivered bar that is unknown or has a value of
    the wrong type, with the value's text. Repeated deliveries repeat it."""
    bars = _parsed_rate_files(files).select(
        "source_file", F.posexplode("doc.items").alias("bar_index", "bar"))
    return bars.select(
        "source_file", "bar_index",
        typed(F.col("bar")["t"], schemas.BAR["t"].dataType).alias("bar_time"),
        F.explode(drifted_fields(F.col("bar"), schemas.BAR)).alias("field", "value"),
    ).select("source_file", "bar_index", "bar_time", "field", F.col("value.text").alias("raw_text"))


def schema_history(rate_files: DataFrame, position_files: DataFrame) -> DataFrame:
    """Every path and kind of value in both feeds, with the number of values and the
    times of the first and last file that had it. Histories of different files can be
    joined by ``merged_history``."""
    texts = rate_files.select(F.lit("rate_files").alias("table_name"), "content", "ingestion_time").union(
        _lines(position_files).select(F.lit("position_files"), "line", "ingestion_time"))
    shapes = texts.select("table_name", "ingestion_time",
                          F.inline(json_shapes(F.col("content"))).alias("path", "json_type", "value_count"))
    return merged_history(shapes.withColumns({"first_seen": F.col("ingestion_time"),
                                              "last_seen": F.col("ingestion_time")}))


def merged_history(parts: DataFrame) -> DataFrame:
    """One row per table, path and kind from partial histories put together."""
    return parts.groupBy("table_name", "path", "json_type").agg(
        F.sum("value_count").alias("value_count"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
