"""Typed bars and current-state tables, computed in batch from the landed
tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailrisk.operators import bars as bar_ops
from tailrisk.operators import upsert
from tailrisk.sources import tables


def raw_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw positions table: landed rows without ``generated_at``."""
    return tables.position_rows(spark, tables_dir).drop("generated_at")


def stage_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered bar of every landed rate document, typed."""
    return bar_ops.stage_rate_bars(tables.rate_responses(spark, tables_dir))


def upsert_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state rates table: the latest bar per date and pair."""
    return upsert.upsert_rate_bars(stage_rate_bars(spark, tables_dir))


def upsert_positions(spark: SparkSession, tables_dir: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The current-state positions table: latest row per date and pair, narrowed
    to the given value columns where a job needs only some."""
    return upsert.upsert_positions(tables.position_rows(spark, tables_dir), columns=columns)


def current_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state rates table narrowed to its closes."""
    return upsert.upsert_rate_bars(bar_ops.stage_closes(tables.rate_responses(spark, tables_dir)),
                                   columns=["close"])


def bar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and pairs with a bar, for jobs that need no value of it."""
    return bar_ops.bar_dates(tables.rate_responses(spark, tables_dir))


def upsert_positions_by_desk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions with desk in the key (null desks left out)."""
    return upsert.upsert_positions(tables.position_rows(spark, tables_dir),
                                   keys=("date", "currency_pair", "desk"))
