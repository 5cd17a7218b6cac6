"""Report datasets, each computed from the VaR fact.

Pass a published ``fact`` to report on it as it is; without one, the fact is
computed from the landed tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrisk.operators import reports
from tailrisk.plans.chain_sql import CHAIN_CTES
from tailrisk.plans.risk_jobs import publish_fact


def _fact(spark: SparkSession, tables_dir: str, fact: DataFrame | None) -> DataFrame:
    return publish_fact(spark, tables_dir) if fact is None else fact


def daily_var_report(spark: SparkSession, tables_dir: str,
                     fact: DataFrame | None = None) -> DataFrame:
    """Daily VaR report: the fact without quantiles, with each row's recency (days_ago) in its pair
    and desk series."""
    return reports.daily_var(_fact(spark, tables_dir, fact))


def current_var(spark: SparkSession, tables_dir: str,
                fact: DataFrame | None = None) -> DataFrame:
    """VaR by pair and desk on the fact's latest date, ranked by USD VaR."""
    return reports.current_var(_fact(spark, tables_dir, fact))


def current_var_per_pair_latest(spark: SparkSession, tables_dir: str,
                                fact: DataFrame | None = None) -> DataFrame:
    """VaR by pair and desk, each pair at its own latest date, so lagging pairs stay visible."""
    return reports.current_var_per_pair_latest(_fact(spark, tables_dir, fact))


def var_by_pair_desk_history(spark: SparkSession, tables_dir: str,
                             fact: DataFrame | None = None) -> DataFrame:
    """VaR by pair and desk for every fact date, ranked within each date."""
    return reports.var_by_pair_desk_history(_fact(spark, tables_dir, fact))


def desk_var_history(spark: SparkSession, tables_dir: str,
                     fact: DataFrame | None = None) -> DataFrame:
    """USD and base VaR per desk per day, with the number of positions."""
    return reports.desk_var_history(_fact(spark, tables_dir, fact))


def var_delta(spark: SparkSession, tables_dir: str,
              fact: DataFrame | None = None) -> DataFrame:
    """Portfolio USD VaR per day, its change from the previous day and a display label."""
    return reports.var_delta(_fact(spark, tables_dir, fact))


def latest_var_change(spark: SparkSession, tables_dir: str,
                      fact: DataFrame | None = None) -> DataFrame:
    """The label of the newest day's portfolio VaR change."""
    return reports.latest_var_change(reports.var_delta(_fact(spark, tables_dir, fact)))


def latest_snapshot(spark: SparkSession, tables_dir: str,
                    fact: DataFrame | None = None) -> DataFrame:
    """All fact rows on the table-wide latest date."""
    return reports.latest_snapshot(_fact(spark, tables_dir, fact))


def portfolio_var(spark: SparkSession, tables_dir: str,
                  fact: DataFrame | None = None) -> DataFrame:
    """Total USD VaR on the latest date, a plain sum without diversification."""
    return reports.portfolio_var(_fact(spark, tables_dir, fact))


def risk_concentration(spark: SparkSession, tables_dir: str,
                       fact: DataFrame | None = None) -> DataFrame:
    """Latest USD VaR per pair across desks, largest first."""
    return reports.risk_concentration(reports.current_var(_fact(spark, tables_dir, fact)))


def stress_scenario(spark: SparkSession, tables_dir: str,
                    fact: DataFrame | None = None) -> DataFrame:
    """Gross USD loss of the latest positions under a 1% adverse rate move."""
    return reports.stress_scenario(_fact(spark, tables_dir, fact))


def stress_by_pair(spark: SparkSession, tables_dir: str,
                   fact: DataFrame | None = None) -> DataFrame:
    """The 1% stress loss of the latest positions per pair."""
    return reports.stress_by_pair(_fact(spark, tables_dir, fact))


def volatility_trend(spark: SparkSession, tables_dir: str,
                     fact: DataFrame | None = None) -> DataFrame:
    """Per day, the sum of series volatilities over each series' 30 newest rows."""
    return reports.volatility_trend(reports.daily_var(_fact(spark, tables_dir, fact)))


def volatility_trend_mean(spark: SparkSession, tables_dir: str,
                          fact: DataFrame | None = None) -> DataFrame:
    """Per day, the mean of series volatilities over each series' 30 newest rows."""
    return reports.volatility_trend(reports.daily_var(_fact(spark, tables_dir, fact)),
                                    lo=1, hi=reports.TREND_ROWS, mean=True)


def var_trend(spark: SparkSession, tables_dir: str,
              fact: DataFrame | None = None) -> DataFrame:
    """Per day, total USD VaR over each series' 30 newest rows."""
    return reports.var_trend(reports.daily_var(_fact(spark, tables_dir, fact)))


# Reference SQL of the report datasets, used as their test oracle.
_REPORT_CTES = CHAIN_CTES + """,
latest AS (SELECT * FROM fact WHERE date = (SELECT max(date) FROM fact)),
dvr AS (
  SELECT date, currency_pair, desk, position_size, direction, var_95_base_currency,
         var_95_usd, volatility_30d, current_rate,
         CAST(row_number() OVER (PARTITION BY currency_pair, desk ORDER BY date DESC) AS INTEGER)
           AS days_ago
  FROM fact
),
daily AS (SELECT date, sum(var_95_usd) AS var_95_usd FROM fact GROUP BY date),
delta AS (
  SELECT date, var_95_usd,
         var_95_usd / nullif(lag(var_95_usd) OVER (ORDER BY date), 0) - 1 AS var_95_usd_delta,
         CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS days_ago
  FROM daily
),
delta_l AS (
  SELECT *, CASE WHEN var_95_usd_delta > 0 THEN '↑ +' WHEN var_95_usd_delta < 0 THEN '↓ '
                 WHEN var_95_usd_delta = 0 THEN '→ ' END
            || CAST(CAST(round(var_95_usd_delta * 100, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%'
            AS var_change_display
  FROM delta
),
cur AS (
  SELECT currency_pair, desk, sum(var_95_base_currency) AS var_95_base_currency,
         sum(var_95_usd) AS var_95_usd
  FROM latest GROUP BY currency_pair, desk
)
"""

DAILY_VAR_REPORT_SQL = _REPORT_CTES + "SELECT * FROM dvr"

CURRENT_VAR_SQL = _REPORT_CTES + """
SELECT currency_pair, desk, var_95_base_currency, var_95_usd,
       CAST(row_number() OVER (ORDER BY var_95_usd DESC NULLS LAST, currency_pair, desk NULLS FIRST)
            AS INTEGER) AS var_rank
FROM cur"""

CURRENT_VAR_PER_PAIR_LATEST_SQL = _REPORT_CTES + """,
own AS (
  SELECT f.* FROM fact f
  JOIN (SELECT currency_pair, max(date) AS d FROM fact GROUP BY currency_pair) m
    ON m.currency_pair = f.currency_pair AND m.d = f.date
),
g AS (
  SELECT currency_pair, desk, date, sum(var_95_base_currency) AS var_95_base_currency,
         sum(var_95_usd) AS var_95_usd
  FROM own GROUP BY currency_pair, desk, date
)
SELECT currency_pair, desk, date, var_95_base_currency, var_95_usd,
       CAST(row_number() OVER (ORDER BY var_95_usd DESC NULLS LAST, currency_pair, desk NULLS FIRST)
            AS INTEGER) AS var_rank
FROM g"""

VAR_BY_PAIR_DESK_HISTORY_SQL = _REPORT_CTES + """,
g AS (
  SELECT date, currency_pair, desk, sum(var_95_base_currency) AS var_95_base_currency,
         sum(var_95_usd) AS var_95_usd
  FROM fact GROUP BY date, currency_pair, desk
)
SELECT date, currency_pair, desk, var_95_base_currency, var_95_usd,
       CAST(row_number() OVER (PARTITION BY date
            ORDER BY var_95_usd DESC NULLS LAST, currency_pair, desk NULLS FIRST) AS INTEGER)
         AS var_rank
FROM g"""

DESK_VAR_HISTORY_SQL = _REPORT_CTES + """
SELECT date, desk, sum(var_95_base_currency) AS var_95_base_currency,
       sum(var_95_usd) AS var_95_usd, count(*) AS positions
FROM fact GROUP BY date, desk"""

VAR_DELTA_SQL = _REPORT_CTES + """
SELECT date, var_95_usd, var_95_usd_delta, days_ago, var_change_display FROM delta_l"""

LATEST_VAR_CHANGE_SQL = _REPORT_CTES + """
SELECT var_change_display FROM delta_l WHERE days_ago = 1"""

LATEST_SNAPSHOT_SQL = _REPORT_CTES + """
SELECT date, currency_pair, desk, position_size, direction, p05, p95, var_95_base_currency,
       var_95_usd, volatility_30d, current_rate FROM latest"""

PORTFOLIO_VAR_SQL = _REPORT_CTES + "SELECT sum(var_95_usd) AS var_95_usd FROM latest"

RISK_CONCENTRATION_SQL = _REPORT_CTES + """
SELECT currency_pair, sum(var_95_usd) AS var_95_usd FROM cur GROUP BY currency_pair
ORDER BY var_95_usd DESC NULLS LAST, currency_pair"""

_STRESS_TERM = """position_size * 0.01 * (CASE WHEN starts_with(currency_pair, 'USD') THEN 1.0
                                       ELSE CAST(current_rate AS DOUBLE) END)"""

STRESS_SCENARIO_SQL = _REPORT_CTES + f"""
SELECT sum({_STRESS_TERM}) AS stress_loss_1pct FROM latest"""

STRESS_BY_PAIR_SQL = _REPORT_CTES + f"""
SELECT currency_pair, sum({_STRESS_TERM}) AS stress_loss_1pct FROM latest GROUP BY currency_pair"""

VOLATILITY_TREND_SQL = _REPORT_CTES + """
SELECT date, sum(volatility_30d) AS volatility_30d FROM dvr
WHERE days_ago BETWEEN 0 AND 30 GROUP BY date"""

VOLATILITY_TREND_MEAN_SQL = _REPORT_CTES + """
SELECT date, avg(volatility_30d) AS volatility_30d FROM dvr
WHERE days_ago BETWEEN 1 AND 30 GROUP BY date"""

VAR_TREND_SQL = _REPORT_CTES + """
SELECT date, sum(var_95_usd) AS var_95_usd FROM dvr
WHERE days_ago BETWEEN 1 AND 30 GROUP BY date"""
