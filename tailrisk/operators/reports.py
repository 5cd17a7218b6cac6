"""Report datasets over the VaR fact.

The fact holds one row per date and pair (or per date, pair and desk), so
every dataset here starts from data already bounded by the calendar. Windows
without a partition clause (the portfolio rank and day-over-day change) run
only over rows that have been aggregated to one per group first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.dates import to_day
from tailrisk.functions.risk import change_label, stress_term
from tailrisk.schemas import MONTH

STRESS_SHOCK = 0.01
TREND_ROWS = 30


def latest_date(fact: DataFrame) -> Column:
    """The greatest date of the whole fact, as a scalar subquery."""
    return fact.select(F.max("date")).scalar()


def latest_snapshot(fact: DataFrame) -> DataFrame:
    """Fact rows on the table-wide latest date; a lagging pair is absent. Of a
    fact stored by month, only the latest month is read."""
    if MONTH in fact.columns:
        fact = fact.where(F.col(MONTH) == fact.select(F.max(MONTH)).scalar())
    return fact.where(F.col("date") == latest_date(fact))


def series_recency(fact: DataFrame, keys: Sequence[str] = ("currency_pair", "desk")) -> DataFrame:
    """Adds ``days_ago``: 1 for each series' newest row, counting up."""
    w = Window.partitionBy(*keys).orderBy(F.desc("date"))
    return fact.withColumn("days_ago", F.row_number().over(w))


def recent_rows(df: DataFrame, lo: int = 1, hi: int = TREND_ROWS) -> DataFrame:
    """Rows whose ``days_ago`` lies in [lo, hi]."""
    return df.where(F.col("days_ago").between(lo, hi))


def daily_var(fact: DataFrame) -> DataFrame:
    """The daily VaR report: the fact without quantiles, with recency."""
    report = fact.select(
        to_day("date").alias("date"), "currency_pair", "desk", "position_size",
        "direction", "var_95_base_currency", "var_95_usd", "volatility_30d", "current_rate")
    return series_recency(report)


def _rank_by_var(df: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    order = [F.desc_nulls_last("var_95_usd"), F.asc("currency_pair"), F.asc_nulls_first("desk")]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("var_rank", F.row_number().over(w))


def var_by_pair_desk(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Base and USD VaR summed per pair and desk (null desk is one group)."""
    return rows.groupBy(*extra_keys, "currency_pair", "desk").agg(
        F.sum("var_95_base_currency").alias("var_95_base_currency"),
        F.sum("var_95_usd").alias("var_95_usd"))


def current_var(fact: DataFrame) -> DataFrame:
    """Ranked VaR by pair and desk on the fact's latest date."""
    ranked = _rank_by_var(var_by_pair_desk(latest_snapshot(fact)))
    return ranked.select("currency_pair", "desk", "var_95_base_currency", "var_95_usd",
                         "var_rank")


def current_var_per_pair_latest(fact: DataFrame) -> DataFrame:
    """Ranked VaR by pair and desk, each pair at its own latest date."""
    w = Window.partitionBy("currency_pair")
    own_latest = fact.withColumn("_pair_latest", F.max("date").over(w)) \
        .where(F.col("date") == F.col("_pair_latest"))
    summed = var_by_pair_desk(own_latest, extra_keys=("date",))
    ranked = _rank_by_var(summed)
    return ranked.select("currency_pair", "desk", "date", "var_95_base_currency",
                         "var_95_usd", "var_rank")


def var_by_pair_desk_history(fact: DataFrame) -> DataFrame:
    """VaR per pair and desk for every fact date, ranked within each date."""
    ranked = _rank_by_var(var_by_pair_desk(fact, extra_keys=("date",)), partition=("date",))
    return ranked.select("date", "currency_pair", "desk", "var_95_base_currency",
                         "var_95_usd", "var_rank")


def desk_var_history(fact: DataFrame) -> DataFrame:
    """VaR per desk per day, with the number of positions."""
    return fact.groupBy("date", "desk").agg(
        F.sum("var_95_base_currency").alias("var_95_base_currency"),
        F.sum("var_95_usd").alias("var_95_usd"),
        F.count(F.lit(1)).alias("positions"))


def portfolio_var(fact: DataFrame) -> DataFrame:
    """Total USD VaR on the latest date; a plain sum, no diversification."""
    return latest_snapshot(fact).agg(F.sum("var_95_usd").alias("var_95_usd"))


def risk_concentration(current: DataFrame) -> DataFrame:
    """Latest USD VaR per pair across desks, largest first."""
    return (current.groupBy("currency_pair").agg(F.sum("var_95_usd").alias("var_95_usd"))
            .orderBy(F.desc_nulls_last("var_95_usd"), F.asc("currency_pair")))


def var_by_day(fact: DataFrame) -> DataFrame:
    """Portfolio USD VaR per fact date."""
    return fact.groupBy(to_day("date").alias("date")).agg(
        F.sum("var_95_usd").alias("var_95_usd"))


def var_delta(fact: DataFrame) -> DataFrame:
    """Portfolio VaR per day, its change from the previous available day,
    its recency and a display label."""
    daily = var_by_day(fact)
    by_date = Window.orderBy("date")
    delta = F.try_divide(F.col("var_95_usd"), F.lag("var_95_usd").over(by_date)) - F.lit(1.0)
    out = (daily.withColumn("var_95_usd_delta", delta)
           .withColumn("days_ago", F.row_number().over(Window.orderBy(F.desc("date")))))
    return out.select("date", "var_95_usd", "var_95_usd_delta", "days_ago",
                      change_label("var_95_usd_delta").alias("var_change_display"))


def latest_var_change(delta: DataFrame) -> DataFrame:
    """The newest day's change label."""
    return delta.where(F.col("days_ago") == 1).select("var_change_display")


def stress_scenario(fact: DataFrame, shock: float = STRESS_SHOCK) -> DataFrame:
    """Gross USD loss of the latest positions under a ``shock`` rate move."""
    term = stress_term("position_size", "currency_pair", "current_rate", shock)
    return latest_snapshot(fact).agg(F.sum(term).alias("stress_loss_1pct"))


def stress_by_pair(fact: DataFrame, shock: float = STRESS_SHOCK) -> DataFrame:
    """The stress loss of the latest positions per pair."""
    term = stress_term("position_size", "currency_pair", "current_rate", shock)
    return latest_snapshot(fact).groupBy("currency_pair").agg(
        F.sum(term).alias("stress_loss_1pct"))


def volatility_trend(report: DataFrame, lo: int = 0, hi: int = TREND_ROWS,
                     mean: bool = False) -> DataFrame:
    """Per day, the sum (or mean) of series volatilities over each series'
    newest rows."""
    agg = F.avg if mean else F.sum
    return recent_rows(report, lo, hi).groupBy("date").agg(
        agg("volatility_30d").alias("volatility_30d"))


def var_trend(report: DataFrame, lo: int = 1, hi: int = TREND_ROWS) -> DataFrame:
    """Per day, total USD VaR over each series' newest rows."""
    return recent_rows(report, lo, hi).groupBy("date").agg(
        F.sum("var_95_usd").alias("var_95_usd"))


def desk_collapse_gap(pair_fact: DataFrame, desk_fact: DataFrame) -> DataFrame:
    """Per date and pair held by two or more desks: the USD VaR of the fact
    keyed by date and pair (which keeps one desk's position) against the sum
    over desks of the desk-keyed fact, and their difference."""
    key = ["date", "currency_pair"]
    totals = desk_fact.groupBy(*key).agg(
        F.count(F.lit(1)).alias("desks"),
        F.sum("var_95_usd").alias("desk_keyed_var_95_usd"))
    kept = pair_fact.select(*key, F.col("desk").alias("kept_desk"),
                            F.col("var_95_usd").alias("pair_keyed_var_95_usd"))
    j = totals.where(F.col("desks") >= 2).join(kept, key, "inner")
    return j.select(*key, "desks", "kept_desk", "pair_keyed_var_95_usd",
                    "desk_keyed_var_95_usd",
                    (F.col("desk_keyed_var_95_usd") - F.col("pair_keyed_var_95_usd"))
                    .alias("var_95_usd_gap"))
