"""Audit jobs over the landed tables and the current state built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrisk.operators import audits, ingest_audit
from tailrisk.plans import current_state
from tailrisk.plans.chain_sql import CHAIN_CTES
from tailrisk.sources import tables


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions with the fields that the audits look at."""
    return current_state.upsert_positions(spark, tables_dir,
                                          columns=["desk", "direction", "position_size"])


def unmatched_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions from the start date that get no fact row, and why (no bar, or no kept return)."""
    return audits.unmatched_positions(_positions(spark, tables_dir),
                                      current_state.current_closes(spark, tables_dir))


def desk_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and pairs reported by several desks, which the date-and-pair upsert collapses."""
    return audits.desk_key_collisions(tables.position_rows(spark, tables_dir))


def cross_pair_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions whose pair neither starts nor ends with USD (their dollar VaR is mis-
    valued)."""
    return audits.cross_pair_positions(_positions(spark, tables_dir))


def stale_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose latest bar lags the table-wide latest date, and by how many days."""
    return audits.stale_pairs(current_state.bar_dates(spark, tables_dir))


def rate_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered in versions with different closes: first and winning close."""
    return audits.rate_restatements(current_state.stage_rate_bars(spark, tables_dir))


def position_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position keys delivered in several files, with how late the last delivery came."""
    return audits.position_restatements(tables.position_rows(spark, tables_dir))


def duplicate_position_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position rows delivered more than once, identical in every column."""
    return audits.duplicate_position_rows(tables.position_rows(spark, tables_dir))


def instruments_without_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured pairs with no stored bar."""
    return audits.instruments_without_bars(tables.instruments(spark, tables_dir),
                                           current_state.bar_dates(spark, tables_dir))


def invalid_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions whose direction is not exactly LONG, SHORT or FLAT (they get zero VaR)."""
    return audits.invalid_directions(_positions(spark, tables_dir))


def suspect_position_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions with a negative, non-zero flat, or missing size."""
    return audits.suspect_position_sizes(_positions(spark, tables_dir))


def oversized_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions more than 100 times their pair's configured base
    size, likely units errors that would inflate VaR a hundredfold."""
    return audits.oversized_positions(_positions(spark, tables_dir),
                                      tables.instruments(spark, tables_dir))


def unlisted_position_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair texts in delivered positions that match no configured pair, with row counts."""
    return audits.unlisted_position_pairs(tables.position_rows(spark, tables_dir),
                                          tables.instruments(spark, tables_dir))


def offgrid_bar_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars whose time is not midnight UTC."""
    return audits.offgrid_bar_times(tables.rate_responses(spark, tables_dir))


def pair_bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: span, bar count, Sunday bars, null closes and largest gap of current bars."""
    return audits.pair_bar_coverage(current_state.current_closes(spark, tables_dir))


def rate_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest bar date in the current rates table."""
    return audits.high_water_mark(current_state.bar_dates(spark, tables_dir))


def fetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured pair, the dates to fetch: table-wide high-water mark through today."""
    return audits.fetch_ranges(tables.instruments(spark, tables_dir),
                               current_state.bar_dates(spark, tables_dir))


def fetch_ranges_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured pair, the dates to fetch from its own high-water mark (or listing date)."""
    return audits.fetch_ranges_per_pair(tables.instruments(spark, tables_dir),
                                        current_state.bar_dates(spark, tables_dir))


def backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holes in each configured pair's rate history, as date ranges to download again."""
    return audits.backfill_ranges(tables.instruments(spark, tables_dir),
                                  current_state.bar_dates(spark, tables_dir))


def ingest_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each not-null ingest rule, with the rows checked."""
    return ingest_audit.ingest_quality_counts(tables.rate_responses(spark, tables_dir),
                                              tables.position_rows(spark, tables_dir))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: time, rows, items and date span taken by ingest."""
    return ingest_audit.ingest_file_summary(tables.rate_responses(spark, tables_dir),
                                            tables.position_rows(spark, tables_dir))


def rescued_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drifted field captured at ingest, one row per field, with its file."""
    return ingest_audit.rescued_fields(tables.rate_responses(spark, tables_dir),
                                       tables.position_rows(spark, tables_dir))


def stage_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every landed document, all versions (batch form)."""
    return current_state.stage_rate_bars(spark, tables_dir)


def upsert_rate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest bar per date and pair (batch form)."""
    return current_state.upsert_rate_bars(spark, tables_dir)


def upsert_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest position per date and pair (batch form)."""
    return current_state.upsert_positions(spark, tables_dir)


# Reference SQL of the audits, used as their test oracle.
_POS = "date, currency_pair, desk, direction, position_size"
_DAY = "86400000"

STAGE_RATE_BARS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, open, close, high, low, number_of_transactions, trading_volume,
       vwap, source_file, ingestion_time, current_timestamp AS processed_time FROM staged"""

UPSERT_RATE_BARS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, open, close, high, low, number_of_transactions, trading_volume,
       vwap, source_file, ingestion_time, current_timestamp AS processed_time FROM cur_bars"""

UPSERT_POSITIONS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, desk, direction, position_size, source_file, ingestion_time,
       rescued_data FROM cur_pos"""

UNMATCHED_POSITIONS_SQL = CHAIN_CTES + f"""
SELECT {_POS},
       CASE WHEN NOT EXISTS (SELECT 1 FROM cur_bars b WHERE b.date = p.date
                             AND b.currency_pair = p.currency_pair) THEN 'no_bar'
            ELSE 'no_return' END AS reason
FROM cur_pos p
WHERE p.date >= DATE '2025-01-01'
  AND NOT EXISTS (SELECT 1 FROM rets r WHERE r.date = p.date AND r.currency_pair = p.currency_pair)"""

DESK_KEY_COLLISIONS_SQL = """
SELECT date, currency_pair, count(DISTINCT desk) AS desk_count FROM position_rows
WHERE date IS NOT NULL AND currency_pair IS NOT NULL AND desk IS NOT NULL
GROUP BY date, currency_pair HAVING count(DISTINCT desk) >= 2"""

CROSS_PAIR_POSITIONS_SQL = CHAIN_CTES + f"""
SELECT {_POS} FROM cur_pos
WHERE NOT starts_with(currency_pair, 'USD') AND NOT ends_with(currency_pair, 'USD')"""

INVALID_DIRECTIONS_SQL = CHAIN_CTES + f"""
SELECT {_POS} FROM cur_pos
WHERE direction IS NULL OR direction NOT IN ('LONG', 'SHORT', 'FLAT')"""

SUSPECT_POSITION_SIZES_SQL = CHAIN_CTES + f"""
SELECT * FROM (
  SELECT {_POS},
         CASE WHEN position_size < 0 THEN 'negative'
              WHEN direction = 'FLAT' AND position_size <> 0 THEN 'flat_not_zero'
              WHEN position_size IS NULL THEN 'missing' END AS issue
  FROM cur_pos) WHERE issue IS NOT NULL"""

UNLISTED_POSITION_PAIRS_SQL = """
SELECT currency_pair, count(*) AS row_count FROM position_rows
WHERE currency_pair IS NOT NULL
  AND currency_pair NOT IN (SELECT currency_pair FROM instruments)
GROUP BY currency_pair"""

DUPLICATE_POSITION_ROWS_SQL = """
SELECT date, currency_pair, desk, direction, position_size, source_file, ingestion_time,
       generated_at, rescued_data, count(*) AS copies
FROM position_rows
GROUP BY ALL HAVING count(*) >= 2"""

POSITION_RESTATEMENTS_SQL = """
SELECT date, currency_pair, count(DISTINCT source_file) AS file_count,
       min(ingestion_time) AS first_ingestion_time, max(ingestion_time) AS last_ingestion_time,
       CAST((DATE '1970-01-01' + CAST(floor(epoch_us(max(ingestion_time)) / 86400000000) AS INTEGER))
            - date AS INTEGER) AS late_days
FROM position_rows WHERE date IS NOT NULL AND currency_pair IS NOT NULL
GROUP BY date, currency_pair HAVING count(DISTINCT source_file) >= 2"""

RATE_RESTATEMENTS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, count(*) AS versions,
       arg_min(close, ingestion_time) AS first_close, arg_max(close, ingestion_time) AS latest_close,
       min(ingestion_time) AS first_ingestion_time, max(ingestion_time) AS latest_ingestion_time
FROM staged WHERE date IS NOT NULL AND currency_pair IS NOT NULL
GROUP BY date, currency_pair HAVING count(DISTINCT close) >= 2"""

OFFGRID_BAR_TIMES_SQL = CHAIN_CTES + f"""
SELECT source_file, currency_pair, t, date AS bar_date FROM staged
WHERE t IS NOT NULL AND t % {_DAY} <> 0"""

RATE_HIGH_WATER_MARK_SQL = CHAIN_CTES + "SELECT max(date) AS high_water_mark FROM cur_bars"

STALE_PAIRS_SQL = CHAIN_CTES + """
SELECT currency_pair, max(date) AS latest_date,
       CAST((SELECT max(date) FROM cur_bars) - max(date) AS INTEGER) AS lag_days
FROM cur_bars GROUP BY currency_pair
HAVING max(date) < (SELECT max(date) FROM cur_bars)"""

PAIR_BAR_COVERAGE_SQL = CHAIN_CTES + """
SELECT currency_pair, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE dayofweek(date) = 0) AS sunday_bars,
       count(*) FILTER (WHERE close IS NULL) AS null_closes,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT currency_pair, date, close,
             date - lag(date) OVER (PARTITION BY currency_pair ORDER BY date) AS gap
      FROM cur_bars)
GROUP BY currency_pair"""

INSTRUMENTS_WITHOUT_BARS_SQL = CHAIN_CTES + """
SELECT currency_pair, listed_on FROM instruments
WHERE currency_pair NOT IN (SELECT currency_pair FROM cur_bars)"""

_MADRID_TODAY = "CAST(timezone('Europe/Madrid', now()) AS DATE)"

FETCH_RANGES_SQL = CHAIN_CTES + f"""
SELECT currency_pair, (SELECT max(date) FROM cur_bars) AS from_date, {_MADRID_TODAY} AS to_date
FROM instruments"""

FETCH_RANGES_PER_PAIR_SQL = CHAIN_CTES + f"""
SELECT i.currency_pair, coalesce(m.d, i.listed_on) AS from_date, {_MADRID_TODAY} AS to_date
FROM instruments i
LEFT JOIN (SELECT currency_pair, max(date) AS d FROM cur_bars GROUP BY currency_pair) m
  ON m.currency_pair = i.currency_pair"""

BACKFILL_RANGES_SQL = CHAIN_CTES + """,
held AS (SELECT currency_pair, date, dayofweek(date) AS weekday FROM cur_bars),
expected AS (
  SELECT i.currency_pair, CAST(c.day AS DATE) AS day
  FROM instruments i,
       generate_series(i.listed_on, (SELECT max(date) FROM held), INTERVAL 1 DAY) AS c(day)
  WHERE dayofweek(c.day) IN (SELECT h.weekday FROM held h WHERE h.currency_pair = i.currency_pair)
     OR (dayofweek(c.day) <> 6
         AND i.currency_pair NOT IN (SELECT h.currency_pair FROM held h))
),
marked AS (
  SELECT e.*, h.date IS NULL AS missing,
         count(h.date) OVER (PARTITION BY e.currency_pair ORDER BY e.day) AS bars_so_far
  FROM expected e LEFT JOIN held h ON h.currency_pair = e.currency_pair AND h.date = e.day
)
SELECT currency_pair, min(day) AS from_date, max(day) AS to_date, count(*) AS missing_days
FROM marked WHERE missing GROUP BY currency_pair, bars_so_far"""

INGEST_QUALITY_COUNTS_SQL = """
SELECT 'rate_responses' AS table_name, 'valid_ticker' AS rule,
       count(*) FILTER (WHERE ticker IS NULL) AS violations, count(*) AS total_rows
FROM rate_responses
UNION ALL
SELECT 'rate_responses', 'valid_results', count(*) FILTER (WHERE results IS NULL), count(*)
FROM rate_responses
UNION ALL
SELECT 'position_rows', 'currency_pair_not_null',
       count(*) FILTER (WHERE currency_pair IS NULL), count(*)
FROM position_rows
UNION ALL
SELECT 'position_rows', 'valid_position', count(*) FILTER (WHERE position_size IS NULL), count(*)
FROM position_rows"""

INGEST_FILE_SUMMARY_SQL = f"""
WITH bars AS (
  SELECT r.source_file, DATE '1970-01-01' + CAST(floor(b.t / {_DAY}) AS INTEGER) AS d
  FROM rate_responses r, unnest(r.results) AS u(b)
)
SELECT 'rate_responses' AS table_name, r.source_file, max(r.ingestion_time) AS ingestion_time,
       count(*) AS rows, CAST(sum(coalesce(len(r.results), 0)) AS BIGINT) AS items,
       (SELECT min(d) FROM bars WHERE bars.source_file = r.source_file) AS first_date,
       (SELECT max(d) FROM bars WHERE bars.source_file = r.source_file) AS last_date
FROM rate_responses r GROUP BY r.source_file
UNION ALL
SELECT 'position_rows', source_file, max(ingestion_time), count(*), count(*), min(date), max(date)
FROM position_rows GROUP BY source_file"""

RESCUED_FIELDS_SQL = """
SELECT 'rate_responses' AS table_name, source_file, j.key AS field,
       CASE WHEN json_type(j.value) = 'VARCHAR' THEN j.value ->> '$' ELSE CAST(j.value AS VARCHAR) END
         AS value
FROM rate_responses, json_each(rescued_data) AS j
WHERE rescued_data IS NOT NULL
UNION ALL
SELECT 'position_rows', source_file, j.key,
       CASE WHEN json_type(j.value) = 'VARCHAR' THEN j.value ->> '$' ELSE CAST(j.value AS VARCHAR) END
FROM position_rows, json_each(rescued_data) AS j
WHERE rescued_data IS NOT NULL"""

INGEST_RATE_DOCUMENTS_SQL = """
SELECT ticker, results, source_file, ingestion_time, rescued_data FROM rate_responses"""

INGEST_POSITION_FILES_SQL = """
SELECT date, currency_pair, desk, direction, position_size, source_file, ingestion_time,
       rescued_data FROM position_rows"""

EXPORT_DAILY_POSITIONS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, desk, direction, position_size, source_file, ingestion_time
FROM cur_pos"""

OVERSIZED_POSITIONS_SQL = CHAIN_CTES + """
SELECT p.date, p.currency_pair, p.desk, p.direction, p.position_size, i.base_size,
       abs(p.position_size) / i.base_size AS size_ratio
FROM cur_pos p JOIN instruments i ON i.currency_pair = p.currency_pair
WHERE abs(p.position_size) / i.base_size > 100"""
