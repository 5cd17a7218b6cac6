"""Jobs on the raw file feed: whole delivered files, before any parsing.

The loads run as incremental streams with a checkpoint, so a later run takes only
new files and a stop neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tailrisk import schemas
from tailrisk.operators import raw_files, risk, updates, upsert
from tailrisk.operators.bars import stage_closes
from tailrisk.plans.ingest_jobs import landed_glob
from tailrisk.plans.risk_jobs import publish_fact_from, publish_returns
from tailrisk.session import new_work_dir
from tailrisk.sources import tables
from tailrisk.sources.sinks import (is_published, materialize, new_version, publish_version,
                                    published_table)
from tailrisk.streaming.ingest import start_file_load


def _loaded(spark: SparkSession, tables_dir: str, name: str,
            parse: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    root = new_work_dir(spark, "files")
    start_file_load(spark, landed_glob(tables_dir, name), f"{root}/{name}",
                    f"{root}/_checkpoints/{name}", parse).awaitTermination()
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def load_rate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rate documents, one per delivered file; a file that can't be read
    keeps its whole text."""
    return _loaded(spark, tables_dir, tables.RATE_FILES, raw_files.rate_documents,
                   schemas.LOADED_RATES)


def load_position_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed positions, one per delivered line; a line that can't be read keeps
    its text and costs no other line."""
    return _loaded(spark, tables_dir, tables.POSITION_FILES, raw_files.position_lines,
                   schemas.LOADED_POSITIONS)


def rate_bar_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unknown or mistyped field inside delivered bars, with its text."""
    return raw_files.bar_drift(tables.rate_files(spark, tables_dir))


def update_schema_history(spark: SparkSession, warehouse: str, rate_files: DataFrame,
                          position_files: DataFrame) -> DataFrame:
    """Adds new files to the stored history of the feeds' fields, so that each file is
    read once. Returns the history as it is now."""
    history = raw_files.schema_history(rate_files, position_files)
    if is_published(spark, warehouse):
        history = raw_files.merged_history(
            published_table(spark, warehouse, "schema_history").unionByName(history))
    version = new_version(warehouse)
    stored = materialize(history, f"{version}/schema_history")
    publish_version(spark, warehouse, version)
    return stored


def feed_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and types found in both raw feeds, with the time each was first and
    last seen, so that changes of a feed get noticed."""
    return update_schema_history(spark, new_work_dir(spark, "schema"),
                                 tables.rate_files(spark, tables_dir),
                                 tables.position_files(spark, tables_dir))


def daily_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily updates published returns and which ones the plausibility rule
    held back. The returns that the last publishing update left are checked and
    published as well, next to the log."""
    documents = load_rate_files(spark, tables_dir)
    root = new_work_dir(spark, "updates")
    log = materialize(updates.update_log(documents), f"{root}/log")
    known = updates.known_to_last_publication(documents, log)
    publish_returns(upsert.upsert_rate_bars(stage_closes(known), columns=["close"]),
                    f"{root}/returns")
    return log


def publish_var_from_files(spark: SparkSession, tables_dir: str,
                           start: str | dt.date = risk.DEFAULT_START) -> DataFrame:
    """The VaR fact as the last publishing update left it, from file texts on.
    Updates with implausible returns are held back until corrections arrive;
    without any publishing update the fact is empty."""
    documents = load_rate_files(spark, tables_dir)
    lines = load_position_files(spark, tables_dir)
    runs = updates.landing_days(documents).union(updates.landing_days(lines)).distinct()
    root = new_work_dir(spark, "fact")
    outcomes = materialize(updates.update_outcomes(documents, runs), f"{root}/updates")
    known = [updates.known_to_last_publication(files, outcomes) for files in (documents, lines)]
    return publish_fact_from(spark, *known, root, start)
