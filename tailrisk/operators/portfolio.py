"""Risk of the portfolio as a whole, where positions offset each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.risk import directional_var, to_usd
from tailrisk.operators.series import SAMPLE_DAYS, SAMPLE_ROWS, TAIL_LEVELS, interpolated_quantile


def signed_exposure() -> Column:
    """Dollars gained for a return of 1: positive for a long position."""
    sign = (F.when(F.col("direction") == "LONG", 1.0).when(F.col("direction") == "SHORT", -1.0)
            .otherwise(0.0))
    return to_usd(sign * F.col("position_size"), "currency_pair", "current_rate")


def scenario_dates(dates: DataFrame, returns: DataFrame, rows: int = SAMPLE_ROWS,
                   days: int = SAMPLE_DAYS) -> DataFrame:
    """For each date, the latest ``rows`` days with any return, none older than
    ``days`` days: ``date`` and ``scenario``."""
    market_days = returns.select(F.col("date").alias("scenario")).distinct()
    near = market_days.select("scenario", F.explode(
        F.sequence("scenario", F.date_add("scenario", days))).alias("date"))
    latest = near.join(dates.select("date").distinct(), "date").groupBy("date").agg(
        F.slice(F.sort_array(F.collect_list("scenario"), asc=False), 1, rows).alias("scenario"))
    return latest.select("date", F.explode("scenario").alias("scenario"))


def position_profits(fact: DataFrame, returns: DataFrame, days: int = SAMPLE_DAYS) -> DataFrame:
    """Each fact row's date and pair, with what its position gains on every recent
    day that has a return of the pair: ``profits``, a map from day to dollars.

    A fact row has a return on its own date, so the pair's recent returns come
    along with that row, and no join repeats the positions for each scenario.
    """
    recent = (Window.partitionBy("currency_pair").orderBy(F.unix_date("date"))
              .rangeBetween(-days, Window.currentRow))
    history = returns.select("currency_pair", "date", F.collect_list(F.struct(
        F.col("date").alias("day"), F.col("daily_return").cast("double").alias("r"))
    ).over(recent).alias("_recent"))
    positions = fact.select("date", "currency_pair", signed_exposure().alias("_exposure"))
    return positions.join(history, ["date", "currency_pair"]).select(
        "date", "currency_pair", F.map_from_entries(F.transform("_recent", lambda s: F.struct(
            s["day"], F.coalesce(F.col("_exposure") * s["r"], F.lit(0.0))))).alias("profits"))


def portfolio_scenarios(profits: DataFrame, returns: DataFrame) -> DataFrame:
    """Per report date, the portfolio's profit in each scenario, gains and losses
    netted: ``scenarios``, an array of ``day`` and ``profit``. A scenario on which no
    position has a return counts with 0."""
    netted = profits.select("date", F.explode("profits").alias("scenario", "profit")).groupBy(
        "date", "scenario").agg(F.sum("profit").alias("profit"))
    days = scenario_dates(profits, returns).join(netted, ["date", "scenario"], "left")
    return days.groupBy("date").agg(F.collect_list(F.struct(
        F.col("scenario").alias("day"), F.coalesce("profit", F.lit(0.0)).alias("profit"))
    ).alias("scenarios"))


def tail_loss(profits: Column, level: float = TAIL_LEVELS[0]) -> Column:
    """The size of the low quantile of an array of profits."""
    return F.abs(interpolated_quantile(F.sort_array(profits), F.size(profits), level))


def diversified_var(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Per report date, the portfolio's one-day 95% VaR by historical simulation,
    with gains and losses netted within each scenario day, next to the plain sum
    of the positions' own VaRs."""
    simulated = portfolio_scenarios(position_profits(fact, returns), returns)
    summed = fact.groupBy("date").agg(F.sum("var_95_usd").alias("summed_var_95_usd"))
    return summed.join(simulated, "date").select(
        "date", tail_loss(F.col("scenarios.profit")).alias("diversified_var_95_usd"),
        "summed_var_95_usd", F.size("scenarios").alias("scenarios"))


def incremental_var(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Per fact row, the portfolio VaR that its pair adds: the VaR with all pairs
    minus the VaR without this one, in the same scenarios. Negative for a hedge."""
    own = position_profits(fact, returns)
    both = own.join(portfolio_scenarios(own, returns), "date").join(
        fact.select("date", "currency_pair", "var_95_usd"), ["date", "currency_pair"])
    without = tail_loss(F.transform("scenarios", lambda s: s["profit"] - F.coalesce(
        F.col("profits")[s["day"]], F.lit(0.0))))
    return both.select("date", "currency_pair", "var_95_usd", without.alias("var_without_pair_usd"),
                       (tail_loss(F.col("scenarios.profit")) - without).alias("incremental_var_usd"))


def dollar_values(bars: DataFrame) -> DataFrame:
    """Dollars per unit of each currency and date, from its pair with USD. A quote in
    dollars comes before one in the currency; null and zero closes don't count."""
    pair, close = F.col("currency_pair"), F.col("close").cast("double")
    quotes = bars.where((F.length(pair) == 6) & (close != 0))
    in_dollars = quotes.where(pair.endswith("USD")).select(
        "date", F.substring(pair, 1, 3).alias("currency"), close.alias("_direct"))
    per_dollar = quotes.where(pair.startswith("USD")).select(
        "date", F.substring(pair, 4, 3).alias("currency"), (1 / close).alias("_inverse"))
    known = in_dollars.join(per_dollar, ["date", "currency"], "full_outer")
    return known.select("date", "currency", F.coalesce("_direct", "_inverse").alias("dollars"))


def currency_exposure(fact: DataFrame, bars: DataFrame) -> DataFrame:
    """Net holdings per date and currency over all rows of the fact. A long position
    holds its base currency and owes the quote currency; a short one the opposite."""
    pair = F.col("currency_pair")
    size = F.when(F.col("direction") == "LONG", F.col("position_size")).when(
        F.col("direction") == "SHORT", -F.col("position_size"))
    owed = -size * F.col("current_rate").cast("double")
    holdings = fact.where((F.length(pair) == 6) & owed.isNotNull()).select("date", F.explode(F.array(
        F.struct(F.substring(pair, 1, 3).alias("currency"), size.alias("amount")),
        F.struct(F.substring(pair, 4, 3).alias("currency"), owed.alias("amount")))).alias("_h"))
    net = holdings.groupBy("date", F.col("_h.currency").alias("currency")).agg(
        F.sum("_h.amount").alias("net_exposure"))
    dollars = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("dollars"))
    return net.join(dollar_values(bars), ["date", "currency"], "left").select(
        "date", "currency", "net_exposure", (F.col("net_exposure") * dollars).alias("net_exposure_usd"))


def _dollar_var(position: str, market: str) -> Column:
    """The VaR of one version's position in another version's market; 0 if unknown."""
    base = directional_var(f"{position}.position_size", f"{position}.direction",
                           f"{market}.p05", f"{market}.p95")
    return F.coalesce(to_usd(base, "currency_pair", f"{market}.current_rate"), F.lit(0.0))


def var_change_drivers(fact: DataFrame, keys: Sequence[str] = ("currency_pair", "desk")) -> DataFrame:
    """What changed the VaR of each series from one fact date to the next: the
    position (in the earlier market), the market, or the row's coming or going. The
    three add up to ``var_change_usd``."""
    values = F.struct("position_size", "direction", "p05", "p95", "current_rate")
    # One row per date: the window is small.
    dates = fact.select("date").distinct().select(
        "date", F.lead("date").over(Window.orderBy("date")).alias("_next"),
        F.lag("date").over(Window.orderBy("date")).isNotNull().alias("_compared"))
    rows = fact.select("date", *keys, values.alias("_values")).join(dates, "date")
    now = rows.where("_compared").select("date", *keys, F.col("_values").alias("now"))
    before = rows.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("date"), *keys, F.col("_values").alias("before"))
    both = now.join(before, ["date", *keys], "full_outer")
    stays = F.col("now").isNotNull() & F.col("before").isNotNull()
    new, old, moved = _dollar_var("now", "now"), _dollar_var("before", "before"), _dollar_var("now", "before")
    effects = both.select(
        "date", *keys, F.when(stays, 0.0).otherwise(new - old).alias("coverage_effect"),
        F.when(stays, moved - old).otherwise(0.0).alias("position_effect"),
        F.when(stays, new - moved).otherwise(0.0).alias("market_effect"))
    total = F.col("coverage_effect") + F.col("position_effect") + F.col("market_effect")
    return effects.select("date", *keys, total.alias("var_change_usd"),
                          "coverage_effect", "position_effect", "market_effect")
