"""Returns, tail quantiles and the VaR fact.

``publish_returns`` and ``publish_fact`` are the publishing steps: the
returns table is staged, checked against the plausibility rule and only then
published, and the fact is computed from the published returns and written
as the fact table. The other jobs are read-only views of the same chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.operators import as_published, backtest
from tailrisk.operators import bars as bar_ops
from tailrisk.operators import portfolio, quality, reports, risk, series, upsert
from tailrisk.plans.chain_sql import CHAIN_CTES, FACT_SELECT
from tailrisk.session import new_work_dir
from tailrisk.sources import tables
from tailrisk.sources.sinks import (materialize, new_version, publish_version,
                                    published_table)


def _checked_returns(bars: DataFrame) -> DataFrame:
    """Kept return candidates, persisted and checked against the
    plausibility rule and the returns table's NOT NULL columns; raises
    ``ExpectationFailed`` when a rule is broken. The caller unpersists."""
    kept = series.kept_returns(series.return_candidates(bars)).persist(
        StorageLevel.MEMORY_AND_DISK)
    rules = {**series.reasonable_return_rule(), **quality.not_null_rules(schemas.RETURNS)}
    try:
        quality.expect_fail(kept.withColumn("processed_time", F.current_timestamp()), rules)
    except Exception:
        kept.unpersist()
        raise
    return kept


def publish_returns(bars: DataFrame, returns_path: str) -> DataFrame:
    """Computes returns of current bars, applies the drop rule, refuses to
    publish when a kept return breaks the plausibility rule, and writes the
    returns table. Returns the published table."""
    kept = _checked_returns(bars)
    try:
        return materialize(series.returns_table(kept), returns_path, schema=schemas.RETURNS)
    finally:
        kept.unpersist()


def publish_returns_and_fact(bars: DataFrame, positions: DataFrame, warehouse: str,
                             start: str | dt.date = risk.DEFAULT_START,
                             series_keys: tuple[str, ...] = ("currency_pair",),
                             by_month: bool = False) -> DataFrame:
    """Current bars and positions to ``returns`` and ``fact``, published
    together in ``warehouse``.

    Raises ``ExpectationFailed`` and writes nothing when a return is
    implausible. Readers keep the earlier tables until both are complete. The
    fact's quantiles are computed from the same persisted rows that were
    published as returns; those rows are already partitioned by pair and sorted
    by date, so the quantile window needs no further shuffle or sort. Returns the
    stored fact. ``by_month`` stores it with one partition per month, so that
    reports on the latest date read one month only.
    """
    warehouse = warehouse.rstrip("/")
    version = new_version(warehouse)
    kept = _checked_returns(bars)
    try:
        materialize(series.returns_table(kept), f"{version}/returns", schema=schemas.RETURNS)
        rows = risk.var_fact(positions, kept, start=start, series_keys=series_keys).select(
            *schemas.FACT_COLUMNS)
        if by_month:
            # A month's rows meet in one task, or in a few if they are many.
            rows = rows.withColumn(schemas.MONTH, F.date_format("date", "yyyy-MM")).hint(
                "rebalance", schemas.MONTH)
        fact = materialize(rows, f"{version}/fact", schema=schemas.FACT,
                           partition_by=[schemas.MONTH] if by_month else [])
    finally:
        kept.unpersist()
    publish_version(bars.sparkSession, warehouse, version)
    return fact


def fact_inputs(landed_rates: DataFrame, landed_positions: DataFrame,
                desk_keyed: bool = False) -> tuple[DataFrame, DataFrame, tuple[str, ...]]:
    """Current bars, current positions and volatility series keys for the
    fact. Only the close of each bar and the position fields of the fact are
    carried through the upserts (and read from storage)."""
    bars = upsert.upsert_rate_bars(bar_ops.stage_closes(landed_rates), columns=["close"])
    fields = ["desk", "direction", "position_size"]
    if desk_keyed:
        positions = upsert.upsert_positions(landed_positions,
                                            keys=("date", "currency_pair", "desk"),
                                            columns=fields)
        return bars, positions, ("currency_pair", "desk")
    return bars, upsert.upsert_positions(landed_positions, columns=fields), ("currency_pair",)


def publish_fact_from(spark: SparkSession, landed_rates: DataFrame, landed_positions: DataFrame,
                      warehouse: str, start: str | dt.date = risk.DEFAULT_START,
                      desk_keyed: bool = False, by_month: bool = False) -> DataFrame:
    """Landed rate and position rows to ``returns`` and ``fact`` below
    ``warehouse``; returns the stored fact."""
    bars, positions, keys = fact_inputs(landed_rates, landed_positions, desk_keyed)
    return publish_returns_and_fact(bars, positions, warehouse, start, keys, by_month)


def publish_fact(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                 start: str | dt.date = risk.DEFAULT_START,
                 desk_keyed: bool = False, by_month: bool = False) -> DataFrame:
    """The landed tables of ``tables_dir`` to the published fact table (in a
    fresh folder below the checkpoint root unless ``warehouse`` is given)."""
    warehouse = warehouse or new_work_dir(spark, "fact")
    return publish_fact_from(spark, tables.rate_responses(spark, tables_dir),
                             tables.position_rows(spark, tables_dir), warehouse, start,
                             desk_keyed, by_month)


def var_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the published one-day 95% VaR fact from 2025-01-01 on."""
    return publish_fact(spark, tables_dir)


def var_fact_desk_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VaR fact with desk in the position key; volatility per pair and
    desk series."""
    return publish_fact(spark, tables_dir, desk_keyed=True)


def var_fact_by_month_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VaR fact, stored with one partition per month. Each publication is a
    version of its own and replaces the earlier fact as a whole."""
    return publish_fact(spark, tables_dir, by_month=True).select(*schemas.FACT_COLUMNS)


def diversified_var(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio VaR per day with netting and diversification, beside the plain sum
    of the positions' VaRs."""
    warehouse = new_work_dir(spark, "diversified")
    fact = publish_fact(spark, tables_dir, warehouse)
    return portfolio.diversified_var(
        fact, published_table(spark, warehouse, "returns", schemas.RETURNS))


def incremental_var(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The portfolio VaR that each pair adds, or saves as a hedge, for every day."""
    warehouse = new_work_dir(spark, "incremental")
    fact = publish_fact(spark, tables_dir, warehouse)
    return portfolio.incremental_var(
        fact, published_table(spark, warehouse, "returns", schemas.RETURNS))


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net open position per currency and day over all desks and pairs."""
    return portfolio.currency_exposure(publish_fact(spark, tables_dir, desk_keyed=True),
                                       _closes(spark, tables_dir))


def var_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why VaR rose or fell from day to day, by pair and desk."""
    return portfolio.var_change_drivers(publish_fact(spark, tables_dir, desk_keyed=True))


def var_as_published(spark: SparkSession, tables_dir: str,
                     start: str | dt.date = risk.DEFAULT_START) -> DataFrame:
    """Each day's VaR as first published next to today's figure, to show what later
    corrections changed."""
    closes = bar_ops.stage_closes(tables.rate_responses(spark, tables_dir))
    published = as_published.var_as_published(closes, tables.position_rows(spark, tables_dir),
                                              start)
    return as_published.restatements(published, publish_fact(spark, tables_dir, start=start))


def var_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, how often the next day's realised loss exceeded the
    published 95% VaR, with Kupiec's likelihood-ratio statistic."""
    warehouse = new_work_dir(spark, "backtest")
    fact = publish_fact(spark, tables_dir, warehouse)
    returns = published_table(spark, warehouse, "returns", schemas.RETURNS)
    return backtest.var_backtest(fact, returns)


def desk_collapse_var_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and pair held by several desks: the USD VaR the date-and-pair
    fact reports against the sum over desks, showing what collapsing desks
    into one position per pair hides. Both facts share one returns pass, and
    both position states come from one aggregation of the raw rows."""
    warehouse = new_work_dir(spark, "desk-gap")
    rates = tables.rate_responses(spark, tables_dir)
    positions = tables.position_rows(spark, tables_dir)
    bars = upsert.upsert_rate_bars(bar_ops.stage_closes(rates), columns=["close"])
    pair_positions, desk_positions = upsert.latest_by_pair_and_desk(
        positions, ["desk", "direction", "position_size"])
    desk_keys = ("currency_pair", "desk")
    kept = _checked_returns(bars)
    try:
        materialize(series.returns_table(kept), f"{warehouse}/returns", schema=schemas.RETURNS)
        pair_fact = materialize(risk.var_fact(pair_positions, kept).select(*schemas.FACT_COLUMNS),
                                f"{warehouse}/fact", schema=schemas.FACT)
        desk_fact = materialize(
            risk.var_fact(desk_positions, kept, series_keys=desk_keys)
            .select(*schemas.FACT_COLUMNS), f"{warehouse}/fact_by_desk", schema=schemas.FACT)
    finally:
        kept.unpersist()
    return reports.desk_collapse_gap(pair_fact, desk_fact)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published, validated returns table."""
    warehouse = new_work_dir(spark, "returns")
    return publish_returns(_closes(spark, tables_dir), f"{warehouse}/returns")


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars narrowed to their close."""
    return upsert.upsert_rate_bars(bar_ops.stage_closes(tables.rate_responses(spark, tables_dir)),
                                   columns=["close"])


def _returns_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated returns without publishing (drop rule applied)."""
    return series.daily_returns(_closes(spark, tables_dir))


def dropped_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the return candidates removed by the drop rule."""
    return series.dropped_returns(series.return_candidates(_closes(spark, tables_dir)))


def return_fail_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept returns that would make the returns update fail."""
    return series.return_fail_rows(series.return_candidates(_closes(spark, tables_dir)))


def tail_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tail quantiles of every return row's lookback sample."""
    return series.tail_quantiles(_returns_view(spark, tables_dir))


def tail_quantiles_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same quantiles from the range self-join form of the sample."""
    return series.tail_quantiles_by_join(_returns_view(spark, tables_dir))


def lookback_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return row's lookback sample, one row per sample member."""
    return series.lookback_sample(_returns_view(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-row rolling volatility of each pair's returns, all dates."""
    return series.rolling_volatility(_returns_view(spark, tables_dir)).select(
        "date", "currency_pair", "volatility_30d")


# Reference SQL of these jobs, used as their test oracle.

VAR_FACT_SQL = CHAIN_CTES + FACT_SELECT

DAILY_RETURNS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, close_rate, prev_close_rate, daily_return,
       current_timestamp AS processed_time
FROM rets"""

DROPPED_RETURNS_SQL = CHAIN_CTES + """
SELECT date, currency_pair, close_rate, prev_close_rate FROM cand_r
WHERE daily_return IS NULL AND prev_close_rate IS NOT NULL"""

RETURN_FAIL_CHECK_SQL = CHAIN_CTES + """
SELECT date, currency_pair, close_rate, prev_close_rate, daily_return FROM rets
WHERE abs(daily_return) >= 0.15"""

TAIL_QUANTILES_SQL = CHAIN_CTES + """
SELECT date, currency_pair, p05, p95, sample_rows, sample_values FROM quant"""

LOOKBACK_SAMPLE_SQL = CHAIN_CTES + """
SELECT date, currency_pair, prev_date, daily_return, previous_daily_return,
       CAST(rn AS INTEGER) AS rn
FROM lb WHERE rn <= 30"""

ROLLING_VOLATILITY_SQL = CHAIN_CTES + """
SELECT date, currency_pair,
       stddev_samp(CAST(daily_return AS DOUBLE)) OVER (
         PARTITION BY currency_pair ORDER BY date
         ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d
FROM rets"""

DESK_KEYED_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "source_file", "direction", "position_size", "rescued_data"))

DESK_FACT_CTES = CHAIN_CTES + """,
desk_pos AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT date, currency_pair, desk, direction, position_size,
           row_number() OVER (PARTITION BY date, currency_pair, desk
                              ORDER BY ingestion_time DESC NULLS LAST, """ + DESK_KEYED_TIES + """) AS rn
    FROM position_rows
    WHERE date IS NOT NULL AND currency_pair IS NOT NULL AND desk IS NOT NULL)
  WHERE rn = 1
),
desk_fact AS (
SELECT p.date, p.currency_pair, p.desk, p.position_size, p.direction, q.p05, q.p95,
  CASE WHEN p.direction = 'LONG' THEN p.position_size * abs(q.p05)
       WHEN p.direction = 'SHORT' THEN p.position_size * abs(q.p95)
       ELSE 0 END AS var_95_base_currency,
  CASE WHEN p.direction = 'LONG' THEN p.position_size * abs(q.p05)
            * (CASE WHEN starts_with(p.currency_pair, 'USD') THEN 1.0 ELSE CAST(b.close AS DOUBLE) END)
       WHEN p.direction = 'SHORT' THEN p.position_size * abs(q.p95)
            * (CASE WHEN starts_with(p.currency_pair, 'USD') THEN 1.0 ELSE CAST(b.close AS DOUBLE) END)
       ELSE 0 END AS var_95_usd,
  stddev_samp(CAST(r.daily_return AS DOUBLE)) OVER (
    PARTITION BY p.currency_pair, p.desk ORDER BY p.date
    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
  b.close AS current_rate
FROM desk_pos p
JOIN quant q ON q.date = p.date AND q.currency_pair = p.currency_pair
JOIN rets r ON r.date = p.date AND r.currency_pair = p.currency_pair
JOIN cur_bars b ON b.date = p.date AND b.currency_pair = p.currency_pair
WHERE p.date >= DATE '2025-01-01'
)
"""

VAR_FACT_DESK_KEYED_SQL = DESK_FACT_CTES + """
SELECT date, currency_pair, desk, position_size, direction, p05, p95, var_95_base_currency,
       var_95_usd, volatility_30d, current_rate FROM desk_fact"""

DESK_COLLAPSE_VAR_GAP_SQL = DESK_FACT_CTES + """,
totals AS (
  SELECT date, currency_pair, count(*) AS desks, sum(var_95_usd) AS desk_keyed_var_95_usd
  FROM desk_fact GROUP BY date, currency_pair HAVING count(*) >= 2
)
SELECT t.date, t.currency_pair, t.desks, f.desk AS kept_desk,
       f.var_95_usd AS pair_keyed_var_95_usd, t.desk_keyed_var_95_usd,
       t.desk_keyed_var_95_usd - f.var_95_usd AS var_95_usd_gap
FROM totals t JOIN fact f ON f.date = t.date AND f.currency_pair = t.currency_pair"""

VAR_FACT_BY_MONTH_PARTITION_SQL = VAR_FACT_SQL

DIVERSIFIED_VAR_SQL = CHAIN_CTES + """,
days AS (SELECT DISTINCT date FROM rets),
scenarios AS (
  SELECT report, scenario FROM (
    SELECT f.date AS report, d.date AS scenario,
           row_number() OVER (PARTITION BY f.date ORDER BY d.date DESC) AS n
    FROM (SELECT DISTINCT date FROM fact) f JOIN days d ON d.date BETWEEN f.date - 35 AND f.date)
  WHERE n <= 30
),
profits AS (
  SELECT s.report, s.scenario, sum(coalesce(
    CASE f.direction WHEN 'LONG' THEN 1 WHEN 'SHORT' THEN -1 ELSE 0 END * f.position_size
    * CAST(r.daily_return AS DOUBLE)
    * CASE WHEN starts_with(f.currency_pair, 'USD') THEN 1 ELSE CAST(f.current_rate AS DOUBLE) END,
    0)) AS profit
  FROM scenarios s JOIN fact f ON f.date = s.report
  LEFT JOIN rets r ON r.date = s.scenario AND r.currency_pair = f.currency_pair
  GROUP BY s.report, s.scenario
),
summed AS (SELECT date, sum(var_95_usd) AS summed_var_95_usd FROM fact GROUP BY date)
SELECT p.report AS date, abs(quantile_cont(p.profit, 0.05)) AS diversified_var_95_usd,
       any_value(s.summed_var_95_usd) AS summed_var_95_usd, CAST(count(*) AS INTEGER) AS scenarios
FROM profits p JOIN summed s ON s.date = p.report GROUP BY p.report"""

CURRENCY_EXPOSURE_SQL = DESK_FACT_CTES + """,
counted AS (
  SELECT date, currency_pair, CASE direction WHEN 'LONG' THEN 1 ELSE -1 END * position_size AS size,
         CAST(current_rate AS DOUBLE) AS rate
  FROM desk_fact
  WHERE length(currency_pair) = 6 AND direction IN ('LONG', 'SHORT')
    AND position_size IS NOT NULL AND current_rate IS NOT NULL
),
net AS (
  SELECT date, currency, sum(amount) AS net_exposure FROM (
    SELECT date, currency_pair[1:3] AS currency, size AS amount FROM counted
    UNION ALL SELECT date, currency_pair[4:6], -size * rate FROM counted)
  GROUP BY date, currency
)
SELECT n.date, n.currency, n.net_exposure, n.net_exposure * CASE WHEN n.currency = 'USD' THEN 1
         ELSE coalesce(nullif(CAST(d.close AS DOUBLE), 0),
                       1 / nullif(CAST(i.close AS DOUBLE), 0)) END AS net_exposure_usd
FROM net n
LEFT JOIN cur_bars d ON d.date = n.date AND d.currency_pair = n.currency || 'USD'
LEFT JOIN cur_bars i ON i.date = n.date AND i.currency_pair = 'USD' || n.currency"""

VAR_BACKTEST_SQL = CHAIN_CTES + """,
nxt AS (
  SELECT date, currency_pair,
         lead(CAST(daily_return AS DOUBLE)) OVER (PARTITION BY currency_pair ORDER BY date)
           AS next_return
  FROM rets
),
rows AS (
  SELECT f.currency_pair, f.var_95_base_currency,
         CASE WHEN f.direction = 'LONG' THEN -f.position_size * n.next_return
              WHEN f.direction = 'SHORT' THEN f.position_size * n.next_return END AS loss
  FROM fact f JOIN nxt n ON n.date = f.date AND n.currency_pair = f.currency_pair
),
per_pair AS (
  SELECT currency_pair,
         count(*) FILTER (WHERE loss IS NOT NULL AND var_95_base_currency IS NOT NULL)
           AS observations,
         count(*) FILTER (WHERE loss IS NOT NULL AND var_95_base_currency IS NOT NULL
                          AND loss > var_95_base_currency) AS breaches
  FROM rows GROUP BY currency_pair
)
SELECT currency_pair, observations, breaches,
       CASE WHEN observations > 0 THEN breaches / observations END AS breach_rate,
       CASE WHEN observations > 0 THEN -2.0 * (
         (CASE WHEN observations - breaches = 0 THEN 0 ELSE (observations - breaches) * ln(0.95) END)
         + (CASE WHEN breaches = 0 THEN 0 ELSE breaches * ln(0.05) END)
         - (CASE WHEN observations - breaches = 0 THEN 0
                 ELSE (observations - breaches) * ln(1 - breaches / observations) END)
         - (CASE WHEN breaches = 0 THEN 0 ELSE breaches * ln(breaches / observations) END))
       END AS kupiec_lr
FROM per_pair"""
