"""Audits of the ingest layer: rule violations, per-file intake and the
fields that drifted from the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.functions.dates import epoch_ms_to_date
from tailrisk.functions.json_text import object_fields
from tailrisk.operators.quality import (position_ingest_rules, rate_ingest_rules,
                                        violation_counts)

RATES_TABLE = "rate_responses"
POSITIONS_TABLE = "position_rows"


def ingest_quality_counts(raw_rates: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """One row per not-null rule of the ingest layer, with its violations and
    the rows checked; every row is kept, repeats count each time."""
    return violation_counts(raw_rates, rate_ingest_rules(), RATES_TABLE).unionByName(
        violation_counts(raw_positions, position_ingest_rules(), POSITIONS_TABLE))


def ingest_file_summary(raw_rates: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """Per landed file: its time, the rows taken, the items in them (bars
    for rate documents, rows for positions) and the span of their dates."""
    bar_dates = F.transform(F.coalesce(F.col("results"), F.array()),
                            lambda b: epoch_ms_to_date(b["t"]))
    rates = raw_rates.select(
        "source_file", "ingestion_time",
        F.coalesce(F.size("results"), F.lit(0)).alias("_items"),
        F.array_min(bar_dates).alias("_first"),
        F.array_max(bar_dates).alias("_last"))
    rate_files = rates.groupBy("source_file").agg(
        F.max("ingestion_time").alias("ingestion_time"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("_items").cast("bigint").alias("items"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"))
    position_files = raw_positions.groupBy("source_file").agg(
        F.max("ingestion_time").alias("ingestion_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.lit(1)).alias("items"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    cols = ["table_name", "source_file", "ingestion_time", "rows", "items", "first_date",
            "last_date"]
    return (rate_files.withColumn("table_name", F.lit(RATES_TABLE)).select(*cols)
            .unionByName(position_files.withColumn("table_name", F.lit(POSITIONS_TABLE))
                         .select(*cols)))


def rescued_fields(raw_rates: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """Every drifted field captured at ingest: one row per top-level key of
    a row's ``rescued_data`` object, with its value as text (strings without
    quotes, other values as JSON). A row that was no JSON object at ingest has
    its whole text there and no fields."""
    def explode_fields(df: DataFrame, table: str) -> DataFrame:
        fields = object_fields(F.col("rescued_data"))
        return (df.where(F.col("rescued_data").isNotNull())
                .select(F.lit(table).alias("table_name"), "source_file",
                        F.explode(fields).alias("field", "value")))
    return explode_fields(raw_rates, RATES_TABLE).unionByName(
        explode_fields(raw_positions, POSITIONS_TABLE))
