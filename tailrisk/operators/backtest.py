"""Backtest of the VaR fact: does the 95% one-day VaR hold?

Each fact row is set against the realised move of the pair's next return
row. A long position loses when the rate falls, a short one when it rises.
A breach is a realised base-currency loss above the row's VaR. Per pair,
the breach count is compared with the 5% the model promises by Kupiec's
proportion-of-failures likelihood ratio (chi-square with one degree of
freedom; above 3.84 the 95% level is rejected at 5% significance).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Breach probability a 95% VaR promises.
EXPECTED_BREACH_RATE = 0.05


def _x_log_y(x: Column, y: Column) -> Column:
    """x * ln(y), with 0 * ln(0) taken as 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(y))


def kupiec_lr(observations: Column, breaches: Column, p: float = EXPECTED_BREACH_RATE) -> Column:
    """Kupiec's proportion-of-failures likelihood ratio."""
    n = observations.cast("double")
    x = breaches.cast("double")
    rate = x / n
    null_ll = _x_log_y(n - x, F.lit(1.0 - p)) + _x_log_y(x, F.lit(p))
    alt_ll = _x_log_y(n - x, F.lit(1.0) - rate) + _x_log_y(x, rate)
    return F.when(n > 0, F.lit(-2.0) * (null_ll - alt_ll))


def realised_losses(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Fact rows with the next return of their pair and the realised
    base-currency loss of the position over that move. Other directions than
    LONG and SHORT have no loss: they cannot breach and are no observations."""
    w = Window.partitionBy("currency_pair").orderBy("date")
    nxt = returns.select(
        "date", "currency_pair",
        F.lead("date").over(w).alias("next_date"),
        F.lead(F.col("daily_return").cast("double")).over(w).alias("next_return"))
    j = fact.join(nxt, ["date", "currency_pair"], "inner")
    size, r = F.col("position_size"), F.col("next_return")
    loss = (F.when(F.col("direction") == "LONG", -size * r)
            .when(F.col("direction") == "SHORT", size * r))
    breach = F.when(loss.isNotNull() & F.col("var_95_base_currency").isNotNull(),
                    loss > F.col("var_95_base_currency"))
    return j.select("date", "currency_pair", "desk", "direction", "position_size",
                    "var_95_base_currency", "next_date", "next_return",
                    loss.alias("realised_loss"), breach.alias("breach"))


def var_backtest(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Per pair: observations, breaches, breach rate and Kupiec's statistic."""
    per_row = realised_losses(fact, returns)
    per_pair = per_row.groupBy("currency_pair").agg(
        F.count("breach").alias("observations"),
        F.count_if(F.col("breach")).alias("breaches"))
    return per_pair.select(
        "currency_pair", "observations", "breaches",
        F.when(F.col("observations") > 0,
               F.col("breaches") / F.col("observations")).alias("breach_rate"),
        kupiec_lr(F.col("observations"), F.col("breaches")).alias("kupiec_lr"))
