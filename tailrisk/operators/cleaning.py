"""Repair and validation of delivered positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrisk.operators.audits import DIRECTIONS
from tailrisk.operators.quality import Rules, expect_drop, holds, violating_rows
from tailrisk.operators.upsert import upsert_positions


def size_from_text(rescued_data: Column) -> Column:
    """A size that was delivered as text, such as ``1,250,000.50``; null unless a
    plain decimal number is left without the commas."""
    digits = F.replace(F.get_json_object(rescued_data, "$.position_size"), F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"\A[+-]?\d+(\.\d+)?\z"), digits.try_cast("double"))


def repair(rows: DataFrame) -> DataFrame:
    """Delivered rows with the pair as six upper-case letters where it had
    slashes, spaces or another case, the direction likewise, and a missing size
    taken from its text."""
    return rows.withColumns({
        "currency_pair": F.upper(F.regexp_replace("currency_pair", r"\A[\s/]+|[\s/]+\z|/", "")),
        "direction": F.upper(F.regexp_replace("direction", r"\A\s+|\s+\z", "")),
        "position_size": F.coalesce("position_size", size_from_text(F.col("rescued_data"))),
    })


def position_rules() -> Rules:
    """What a repaired row must meet to count."""
    size = F.col("position_size")
    return {
        "date_missing": F.col("date").isNotNull(),
        "pair_not_listed": F.col("_listed").isNotNull(),
        "direction_unknown": F.col("direction").isin(*DIRECTIONS),
        "size_missing_or_negative": (size >= 0) & ~F.isnan(size),
    }


def _judged(position_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    listed = instruments.select("currency_pair", F.lit(True).alias("_listed")).distinct()
    return repair(position_rows).join(listed, "currency_pair", "left")


def clean_positions(position_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """The latest valid version of each date and repaired pair. An invalid newer row
    never replaces a valid one."""
    valid = expect_drop(_judged(position_rows, instruments), position_rules())
    return upsert_positions(valid, columns=["desk", "direction", "position_size"]).select(
        "date", "currency_pair", "desk", "direction", "position_size", "source_file",
        "ingestion_time")


def quarantined_positions(position_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every row that is no use even after repair, as delivered, with the names of
    the rules it breaks in ``reason``."""
    columns = position_rows.columns
    delivered = position_rows.withColumn("_delivered", F.struct(*columns))
    rules = position_rules()
    broken = F.concat_ws(", ", *[F.when(~holds(rule), F.lit(name))
                                 for name, rule in rules.items()])
    return violating_rows(_judged(delivered, instruments), rules).select(
        "_delivered.*", broken.alias("reason"))
