"""Ingest, staging and upsert jobs run as incremental streams over a landed
tables folder, plus the export of current positions and the restatement
report.

The streaming jobs start a fresh warehouse below the checkpoint root, take
every landed row available now (a later run would take only new files),
and return the table they maintain.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.operators import cleaning, risk
from tailrisk.operators.bars import stage_closes
from tailrisk.operators.upsert import BAR_TIEBREAK, latest_now_and_before, version_of
from tailrisk.plans import current_state
from tailrisk.plans.chain_sql import chain_ctes
from tailrisk.plans.risk_jobs import publish_returns_and_fact
from tailrisk.session import new_work_dir
from tailrisk.sources import tables
from tailrisk.sources.sinks import (export_daily_json, materialize, new_version,
                                    publish_version)
from tailrisk.streaming import refresh as chain
from tailrisk.streaming.ingest import ingest_positions, ingest_rates

# Microsecond timestamps survive a JSON round trip only with this format.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def landed_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly one landed table's files. File streams
    take a folder or a glob, not a single file path."""
    path = tables.table_path(tables_dir, name)
    return path[:-1] + f"[{path[-1]}]"


def _ingested_rates(spark: SparkSession, tables_dir: str) -> chain.Warehouse:
    wh = chain.Warehouse(new_work_dir(spark, "ingest"))
    ingest_rates(spark, landed_glob(tables_dir, tables.RATE_RESPONSES), wh.raw_rates,
                 wh.checkpoint("ingest_rates"), fmt="table")
    return wh


def _ingested_positions(spark: SparkSession, tables_dir: str) -> chain.Warehouse:
    wh = chain.Warehouse(new_work_dir(spark, "ingest"))
    ingest_positions(spark, landed_glob(tables_dir, tables.POSITION_ROWS), wh.raw_positions,
                     wh.checkpoint("ingest_positions"), fmt="table")
    return wh


def ingest_rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rates table after incremental ingest of the landed documents."""
    wh = _ingested_rates(spark, tables_dir)
    return spark.read.schema(schemas.RAW_RATES).parquet(wh.raw_rates)


def ingest_position_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw positions table after incremental ingest of the landed rows."""
    wh = _ingested_positions(spark, tables_dir)
    return spark.read.parquet(wh.raw_positions).select(*[f.name for f in
                                                         schemas.RAW_POSITIONS.fields])


def stage_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table: typed bars of every ingested document."""
    wh = _ingested_rates(spark, tables_dir)
    chain.stage_new_documents(spark, wh)
    return spark.read.parquet(wh.staged_bars)


def upsert_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state rates table maintained incrementally."""
    wh = _ingested_rates(spark, tables_dir)
    chain.stage_new_documents(spark, wh)
    chain.upsert_new_rows(spark, wh.staged_bars, schemas.BARS, wh.current_bars,
                          wh.checkpoint("upsert_bars"), wh.staging, chain.KEY,
                          stamp="processed_time", tiebreak=BAR_TIEBREAK)
    return spark.read.parquet(wh.current_bars).drop(chain.MONTH)


def upsert_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state positions table maintained incrementally."""
    wh = _ingested_positions(spark, tables_dir)
    chain.upsert_new_rows(spark, wh.raw_positions, schemas.RAW_POSITIONS,
                          wh.current_positions, wh.checkpoint("upsert_positions"),
                          wh.staging, chain.KEY)
    return spark.read.parquet(wh.current_positions).drop(chain.MONTH)


EXPORT_COLUMNS = ["date", "currency_pair", "desk", "direction", "position_size",
                  "source_file", "ingestion_time"]


def write_positions_json(positions: DataFrame, path: str, dates: Column | None = None) -> None:
    """Writes current positions of the chosen dates as JSON lines, one folder
    per date, replacing only those folders."""
    rows = positions.select(*EXPORT_COLUMNS)
    if dates is not None:
        rows = rows.where(dates)
    export_daily_json(rows, path, "date", {"timestampFormat": JSON_TIMESTAMP_FORMAT})


def read_positions_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported positions read back with declared types."""
    stored = (spark.read.schema(schemas.RAW_POSITIONS)
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    return stored.select(*EXPORT_COLUMNS)


def export_daily_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports every date of the current positions, then rewrites the latest
    date again (which must leave the same content), and reads back all."""
    positions = current_state.upsert_positions(spark, tables_dir)
    path = f"{new_work_dir(spark, 'export')}/positions"
    write_positions_json(positions, path)
    latest = positions.select(F.max("date")).scalar()
    write_positions_json(positions, path, F.col("date") == latest)
    return read_positions_json(spark, path)


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired, validated current positions. Rows that can't be repaired go to a
    quarantine table, with the reason, which is published together with them."""
    rows = tables.position_rows(spark, tables_dir)
    instruments = tables.instruments(spark, tables_dir)
    warehouse = new_work_dir(spark, "clean")
    version = new_version(warehouse)
    clean = materialize(cleaning.clean_positions(rows, instruments), f"{version}/positions")
    materialize(cleaning.quarantined_positions(rows, instruments), f"{version}/quarantine")
    publish_version(spark, warehouse, version)
    return clean


def default_cutoff(landed_rates: DataFrame, days: int = 30) -> dt.datetime | None:
    """Cutoff instant ``days`` before the newest landed rate document."""
    row = landed_rates.select(
        (F.max("ingestion_time") - F.expr(f"INTERVAL {days} DAYS")).alias("t")).first()
    return None if row is None else row["t"]


def fact_changes(before: DataFrame, after: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Fact keys added, removed or changed between two fact versions."""
    key = ["date", "currency_pair"]
    value_cols = [c for c in schemas.FACT_COLUMNS if c not in key]
    b = before.select(*key, *[F.col(c).alias(f"b_{c}") for c in value_cols],
                      F.lit(True).alias("_in_b"))
    a = after.select(*key, *[F.col(c).alias(f"a_{c}") for c in value_cols],
                     F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    doubles = {"position_size", "p05", "p95", "var_95_base_currency", "var_95_usd",
               "volatility_30d"}
    differs = F.lit(False)
    for c in value_cols:
        x, y = F.col(f"b_{c}"), F.col(f"a_{c}")
        if c in doubles:
            same = (x.isNull() & y.isNull()) | (
                x.isNotNull() & y.isNotNull()
                & (F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))))
        else:
            same = x.eqNullSafe(y)
        differs = differs | ~same
    kind = (F.when(F.col("_in_b").isNull(), F.lit("added"))
            .when(F.col("_in_a").isNull(), F.lit("removed"))
            .when(differs, F.lit("changed")))
    return j.select(*key, kind.alias("change_kind"),
                    F.col("b_var_95_usd").alias("var_95_usd_before"),
                    F.col("a_var_95_usd").alias("var_95_usd_after")).where(
        F.col("change_kind").isNotNull())


def restate_late_corrections(spark: SparkSession, tables_dir: str,
                             cutoff: dt.datetime | None = None,
                             start: str | dt.date = risk.DEFAULT_START) -> DataFrame:
    """Fact rows added, changed or removed by rows landed at or after the
    cutoff (by default 30 days before the newest rate document).

    One aggregate over the landed history yields both the current state as
    of the cutoff and the current state now, so the history is scanned and
    shuffled once. From each, returns and the fact are recomputed in full
    and published; the two facts are compared key by key.
    """
    rates = tables.rate_responses(spark, tables_dir)
    positions = tables.position_rows(spark, tables_dir)
    cut = cutoff if cutoff is not None else default_cutoff(rates)
    cut_col = F.lit(cut).cast("timestamp")
    closes = stage_closes(rates)
    bar_cols = ["date", "currency_pair", "ingestion_time", "source_file", "close"]
    bars = latest_now_and_before(closes.select(*bar_cols), ["date", "currency_pair"], cut_col,
                                 tiebreak=BAR_TIEBREAK).persist(StorageLevel.MEMORY_AND_DISK)
    pos_cols = ["date", "currency_pair", "desk", "direction", "position_size", "source_file",
                "ingestion_time"]
    current = latest_now_and_before(positions.select(*pos_cols), ["date", "currency_pair"],
                                    cut_col).persist(StorageLevel.MEMORY_AND_DISK)
    root = new_work_dir(spark, "restate")
    try:
        before = publish_returns_and_fact(
            version_of(bars, "before", bar_cols), version_of(current, "before", pos_cols),
            f"{root}/before", start)
        after = publish_returns_and_fact(
            version_of(bars, "now", bar_cols), version_of(current, "now", pos_cols),
            f"{root}/after", start)
    finally:
        bars.unpersist()
        current.unpersist()
    return fact_changes(before, after)


def _close_sql(col: str) -> str:
    b, a = f"b.{col}", f"a.{col}"
    return (f"(({b} IS NULL AND {a} IS NULL) OR ({b} IS NOT NULL AND {a} IS NOT NULL AND "
            f"abs({b} - {a}) <= 1e-9 * greatest(abs({b}), abs({a}))))")


CLEAN_POSITIONS_SQL = r"""
WITH repaired AS (
  SELECT date, upper(regexp_replace(currency_pair, '[\s/]', '', 'g')) AS currency_pair, desk,
         upper(trim(direction)) AS direction,
         coalesce(position_size, TRY_CAST(replace(
           json_extract_string(rescued_data, '$.position_size'), ',', '') AS DOUBLE)) AS position_size,
         source_file, ingestion_time
  FROM position_rows
)
SELECT date, currency_pair, desk, direction, position_size, source_file, ingestion_time
FROM repaired
WHERE date IS NOT NULL AND currency_pair IN (SELECT currency_pair FROM instruments)
  AND direction IN ('LONG', 'SHORT', 'FLAT') AND position_size >= 0
QUALIFY row_number() OVER (
  PARTITION BY date, currency_pair
  ORDER BY ingestion_time DESC, source_file DESC, desk DESC NULLS LAST, direction DESC,
           position_size DESC) = 1"""

# Reference SQL of the restatement report, used as its test oracle: the
# chain over rows landed before the default cutoff, the chain over all rows,
# and their key-by-key comparison.
RESTATE_LATE_CORRECTIONS_SQL = (
    "WITH cutoff AS (SELECT max(ingestion_time) - INTERVAL 720 HOUR AS t FROM rate_responses),\n"
    "rates_before AS (SELECT * FROM rate_responses "
    "WHERE ingestion_time < (SELECT t FROM cutoff)),\n"
    "positions_before AS (SELECT * FROM position_rows "
    "WHERE ingestion_time < (SELECT t FROM cutoff)),\n"
    + chain_ctes("rates_before", "positions_before", "_b") + ",\n"
    + chain_ctes() + """
SELECT coalesce(a.date, b.date) AS date, coalesce(a.currency_pair, b.currency_pair) AS currency_pair,
       CASE WHEN b.date IS NULL THEN 'added' WHEN a.date IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       b.var_95_usd AS var_95_usd_before, a.var_95_usd AS var_95_usd_after
FROM fact_b b FULL OUTER JOIN fact a ON a.date = b.date AND a.currency_pair = b.currency_pair
WHERE b.date IS NULL OR a.date IS NULL OR NOT (
  b.desk IS NOT DISTINCT FROM a.desk AND b.direction IS NOT DISTINCT FROM a.direction
  AND b.current_rate IS NOT DISTINCT FROM a.current_rate AND """
    + " AND ".join(_close_sql(c) for c in ("position_size", "p05", "p95", "var_95_base_currency",
                                           "var_95_usd", "volatility_30d"))
    + ")")
