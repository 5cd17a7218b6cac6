"""The VaR fact: positions joined to the tail quantiles and close of their
date and pair, with directional VaR, its dollar value and 30-row volatility."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.functions.risk import directional_var
from tailrisk.operators.series import (SAMPLE_DAYS, SAMPLE_ROWS, TAIL_LEVELS,
                                       with_tail_quantiles)

# First reporting date; earlier returns still feed the lookback sample.
DEFAULT_START = "2025-01-01"
VOLATILITY_ROWS = 30


def _date_lit(d: str | dt.date) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def report_from(df: DataFrame, start: str | dt.date = DEFAULT_START) -> DataFrame:
    """Rows dated on or after the start date."""
    return df.where(F.col("date") >= _date_lit(start))


def reporting_quantiles(returns: DataFrame, start: str | dt.date = DEFAULT_START,
                        levels: Sequence[float] = TAIL_LEVELS,
                        rows: int = SAMPLE_ROWS, days: int = SAMPLE_DAYS) -> DataFrame:
    """Quantiles, return and close of return rows dated from ``start``.

    Rows older than ``start - days`` cannot enter the sample of a reporting
    row, so they are filtered before the window (and pushed to the scan).
    """
    s = _date_lit(start)
    r = returns.where(F.col("date") >= F.date_sub(s, days)).select(
        "date", "currency_pair", "daily_return", "close_rate")
    return with_tail_quantiles(r, levels, rows, days).where(F.col("date") >= s)


def var_fact(positions: DataFrame, returns: DataFrame, bars: DataFrame | None = None,
             start: str | dt.date = DEFAULT_START,
             levels: Sequence[float] = TAIL_LEVELS, rows: int = SAMPLE_ROWS,
             days: int = SAMPLE_DAYS, volatility_rows: int = VOLATILITY_ROWS,
             series_keys: Sequence[str] = ("currency_pair",)) -> DataFrame:
    """One-day historical VaR per current position from ``start`` on.

    ``positions`` must be unique per (date, currency_pair) — or per
    ``series_keys`` plus date when desk is in the key. A position gets a row
    only if its date and pair have a return row (and a bar, which every
    return row has). ``current_rate`` is the day's close, taken from the
    returns table unless a bars table is passed. Volatility runs over the
    output rows of each series.
    """
    q = reporting_quantiles(returns, start, levels, rows, days)
    p = report_from(positions, start).select(
        "date", "currency_pair", "desk", "position_size", "direction")
    fact = p.join(q, ["date", "currency_pair"], "inner")
    if bars is not None:
        fact = fact.drop("close_rate").join(
            bars.select("date", "currency_pair", F.col("close").alias("close_rate")),
            ["date", "currency_pair"], "inner")
    rate = F.col("close_rate").cast(schemas.PRICE)
    usd_factor = F.when(F.col("currency_pair").startswith("USD"), F.lit(1.0)) \
        .otherwise(rate.cast("double"))
    base = directional_var("position_size", "direction", "p05", "p95")
    usd = (F.when(F.col("direction") == F.lit("LONG"),
                  F.col("position_size") * F.abs("p05") * usd_factor)
           .when(F.col("direction") == F.lit("SHORT"),
                 F.col("position_size") * F.abs("p95") * usd_factor)
           .otherwise(F.lit(0.0)))
    vol_w = (Window.partitionBy(*series_keys).orderBy("date")
             .rowsBetween(-(volatility_rows - 1), Window.currentRow))
    vol = F.stddev_samp(F.col("daily_return").cast("double")).over(vol_w)
    return fact.select(
        "date", "currency_pair", "desk", "position_size", "direction",
        F.col("p05"), F.col("p95"),
        base.alias("var_95_base_currency"),
        usd.alias("var_95_usd"),
        vol.alias("volatility_30d"),
        rate.alias("current_rate"),
    )
