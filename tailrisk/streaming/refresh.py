"""Incremental refresh: landed files to the published fact, run after run.

A run has seven steps, each restartable on its own:

1. ingest new rate documents into the raw rates table (file stream);
2. ingest new position rows into the raw positions table (file stream);
3. stage the new raw documents as typed bars (stream over the raw table,
   appended to the staging table);
4. upsert the current bars: every micro-batch of new staged bars is merged
   with the current-state partitions (months) it touches, keeping the latest
   version per key, and only those partitions are overwritten;
5. the same for current positions from new raw position rows;
6. recompute returns from the current bars and publish them only if the
   plausibility rule holds;
7. recompute the fact from current positions and the published returns.

A limit of files per micro-batch holds for every stream of the run, so a large
backlog is worked off in bounded batches from ingest to upsert.

State lives in tables, not in a state store. The append-only raw and
staging tables are the full history; current state is the latest version
per key, merged batch by batch, and a replayed batch reuses its finished
merge. There is no watermark, so a correction of any age is applied.
Returns and fact are recomputed in full, because the rolling volatility
counts rows with no calendar bound.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tailrisk import schemas
from tailrisk.operators import risk
from tailrisk.operators.bars import stage_rate_bars
from tailrisk.operators.upsert import BAR_TIEBREAK, apply_changes, latest_by_key
from tailrisk.plans.risk_jobs import publish_returns_and_fact
from tailrisk.sources.sinks import is_missing, published_table
from tailrisk.streaming.ingest import (RuleCounts, await_all, file_stream, start_append,
                                      start_position_ingest, start_rate_ingest)

MONTH = schemas.MONTH
KEY = ("date", "currency_pair")
DESK_KEY = ("date", "currency_pair", "desk")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the tables one refresh chain maintains."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"

    raw_rates = property(lambda self: self.table("raw_rates"))
    raw_positions = property(lambda self: self.table("raw_positions"))
    staged_bars = property(lambda self: self.table("staged_bars"))
    current_bars = property(lambda self: self.table("current_bars"))
    current_positions = property(lambda self: self.table("current_positions"))


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(MONTH, T.StringType())])


CURRENT_BARS_SCHEMA = _with_month(schemas.BARS)
CURRENT_POSITIONS_SCHEMA = _with_month(schemas.RAW_POSITIONS)


def start_staging(spark: SparkSession, wh: Warehouse,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts step 3: typed bars of raw documents not staged before."""
    raw = file_stream(spark, max_files_per_trigger).schema(schemas.RAW_RATES).parquet(wh.raw_rates)
    return start_append(stage_rate_bars(raw), wh.staged_bars, wh.checkpoint("stage_bars"))


def stage_new_documents(spark: SparkSession, wh: Warehouse) -> None:
    """Step 3, run to completion."""
    start_staging(spark, wh).awaitTermination()


def _current_months(spark: SparkSession, table_path: str, months: list[str]) -> DataFrame | None:
    """The given month partitions of a current-state table; None before the
    table's first write."""
    try:
        return spark.read.parquet(table_path).where(F.col(MONTH).isin(*months))
    except Exception as exc:  # the table does not exist before its first batch
        if is_missing(exc):
            return None
        raise


def _staged_batch(spark: SparkSession, marker_path: str) -> str | None:
    """The batch id recorded next to a staged merge, if any."""
    try:
        row = spark.read.text(marker_path).first()
    except Exception as exc:  # no merge staged yet
        if is_missing(exc):
            return None
        raise
    return None if row is None else row[0]


def merge_batch(batch: DataFrame, table_path: str, staging: str, batch_id: str,
                keys: Sequence[str], stamp: str | None = None,
                tiebreak: Sequence[str] = ("source_file",)) -> None:
    """Folds one micro-batch of new history rows into a current-state table.

    Only the month partitions the batch touches are read (current state is
    one row per key, far smaller than the history) and merged with the batch
    as the latest version per key; then only those partitions are
    overwritten. The merged partitions are first written to a staging
    folder of the table, followed by a marker naming the batch. When the
    same batch is replayed after a stop, a finished merge is reused instead
    of merging again against a partly overwritten table, which makes the
    fold idempotent. The next batch overwrites the staging folder, so it
    never holds more than one batch. Batch ids come from the stream's
    checkpoint: a stream restarted from a fresh checkpoint needs a fresh
    staging folder as well.
    """
    spark = batch.sparkSession
    name = table_path.rstrip("/").rsplit("/", 1)[-1]
    staged_path = f"{staging}/{name}"
    marker_path = f"{staging}/{name}-batch"
    if _staged_batch(spark, marker_path) != batch_id:
        rows = batch.where(F.col(MONTH).isNotNull())
        months = [r[0] for r in rows.select(MONTH).distinct().collect()]
        if not months:
            return
        current = _current_months(spark, table_path, months)
        merged = (latest_by_key(rows, keys, tiebreak=tiebreak) if current is None
                  else apply_changes(current, rows, keys, tiebreak=tiebreak))
        if stamp:
            merged = merged.withColumn(stamp, F.current_timestamp())
        merged.write.mode("overwrite").parquet(staged_path)
        (spark.createDataFrame([(batch_id,)], "value string").coalesce(1)
         .write.mode("overwrite").text(marker_path))
    # A month's rows meet in one task, or in a few if they are many.
    (spark.read.parquet(staged_path).hint("rebalance", MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table_path))


def start_upsert(spark: SparkSession, source_path: str, source_schema: T.StructType,
                 table_path: str, checkpoint: str, staging: str, keys: Sequence[str],
                 stamp: str | None = None, tiebreak: Sequence[str] = ("source_file",),
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts steps 4 or 5: folding new history rows into a current-state
    table.

    Each micro-batch is persisted for the fold (it is read twice: for the
    short list of month partitions it touches, and for the merge); its rows
    stay on the executors.
    """
    name = table_path.rstrip("/").rsplit("/", 1)[-1]
    run_id = uuid.uuid4().hex[:8]

    def fold(batch: DataFrame, epoch_id: int) -> None:
        cached = (batch.withColumn(MONTH, F.date_format("date", "yyyy-MM"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            merge_batch(cached, table_path, staging, str(epoch_id), keys, stamp,
                        tiebreak)
        finally:
            cached.unpersist()

    stream = file_stream(spark, max_files_per_trigger).schema(source_schema).parquet(source_path)
    return (stream.writeStream.foreachBatch(fold).queryName(f"upsert-{name}-{run_id}")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def upsert_new_rows(spark: SparkSession, source_path: str, source_schema: T.StructType,
                    table_path: str, checkpoint: str, staging: str, keys: Sequence[str],
                    stamp: str | None = None, tiebreak: Sequence[str] = ("source_file",)) -> None:
    """Steps 4 or 5, run to completion."""
    start_upsert(spark, source_path, source_schema, table_path, checkpoint, staging, keys,
                 stamp, tiebreak).awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the table does not exist before its first batch
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


def publish(spark: SparkSession, wh: Warehouse,
            start: str | dt.date = risk.DEFAULT_START, desk_keyed: bool = False) -> DataFrame:
    """Steps 6 and 7: returns and fact from the current state."""
    bars = _read_or_empty(spark, wh.current_bars, CURRENT_BARS_SCHEMA).drop(MONTH)
    positions = _read_or_empty(spark, wh.current_positions, CURRENT_POSITIONS_SCHEMA).drop(MONTH)
    series_keys = ("currency_pair", "desk") if desk_keyed else ("currency_pair",)
    return publish_returns_and_fact(bars, positions, wh.root, start, series_keys)


def refresh(spark: SparkSession, rate_landing: str, position_landing: str, warehouse: str,
            fmt: str = "json", start: str | dt.date = risk.DEFAULT_START,
            source_options: dict[str, str] | None = None, desk_keyed: bool = False,
            max_files_per_trigger: int | None = None) -> dict:
    """One incremental run from landed files to the published fact.

    ``rate_landing`` and ``position_landing`` are folders or globs of landed
    files (``fmt`` is ``json`` for delivered files, ``table`` for Parquet
    rows that already carry lineage); ``source_options`` go to both file
    sources. With ``desk_keyed`` current positions are kept per date, pair
    and desk (a warehouse keeps one keying for its life).
    ``max_files_per_trigger`` splits a large backlog (a first run over years
    of landed files) into bounded micro-batches, in every stage. Returns
    this run's ingest rule counts; ``published_fact`` reads the fact. Raises
    ``ExpectationFailed`` without touching the published returns and fact
    when a recomputed return is implausible.
    """
    wh = Warehouse(warehouse)
    # Independent streams run side by side: both ingests; then staging of
    # the new documents next to the position upsert, which the bar upsert
    # joins as soon as staging is done.
    with RuleCounts(spark) as rules:
        rates = start_rate_ingest(spark, rate_landing, wh.raw_rates,
                                  wh.checkpoint("ingest_rates"), fmt, max_files_per_trigger,
                                  source_options)
        positions = start_position_ingest(spark, position_landing, wh.raw_positions,
                                          wh.checkpoint("ingest_positions"), fmt,
                                          max_files_per_trigger, source_options)
        await_all([rates, positions])
        counts = {"rates": rules.of(rates), "positions": rules.of(positions)}
    staging = start_staging(spark, wh, max_files_per_trigger)
    position_upsert = start_upsert(spark, wh.raw_positions, schemas.RAW_POSITIONS,
                                   wh.current_positions, wh.checkpoint("upsert_positions"),
                                   wh.staging, DESK_KEY if desk_keyed else KEY,
                                   max_files_per_trigger=max_files_per_trigger)
    try:
        staging.awaitTermination()
    except Exception:
        await_all([position_upsert])
        raise
    # The bar upsert needs only the staged bars; it runs next to whatever is
    # left of the position upsert.
    bar_upsert = start_upsert(spark, wh.staged_bars, schemas.BARS, wh.current_bars,
                              wh.checkpoint("upsert_bars"), wh.staging, KEY,
                              stamp="processed_time", tiebreak=BAR_TIEBREAK,
                              max_files_per_trigger=max_files_per_trigger)
    await_all([position_upsert, bar_upsert])
    publish(spark, wh, start, desk_keyed)
    return counts


def published_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The fact table last published by ``refresh``."""
    return published_table(spark, warehouse, "fact", schemas.FACT)
