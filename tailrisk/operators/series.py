"""Per-pair return series: previous close, simple returns, the bounded
lookback sample, exact tail quantiles and rolling volatility.

Every window here is partitioned by pair and ordered by date, so the lag, the
quantile sample and the volatility share one shuffle and one sort. A pair's
series holds at most one row per calendar day, so a window partition is
bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.functions.dates import lookback_start
from tailrisk.operators.quality import enforce_schema, expect_drop, violating_rows

# Lookback bounds of the VaR sample: at most 30 rows, none older than 35 days.
SAMPLE_ROWS = 30
SAMPLE_DAYS = 35
# Tail levels of the 95% one-day VaR.
TAIL_LEVELS = (0.05, 0.95)
# Returns at or above this magnitude are implausible for a daily FX move.
MAX_ABS_RETURN = 0.15
# decimal(18,16) holds magnitudes below 100.
_RETURN_LIMIT = 100


def series_window(keys: Sequence[str] = ("currency_pair",), order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def return_candidates(bars: DataFrame,
                      keys: Sequence[str] = ("currency_pair",)) -> DataFrame:
    """Every current bar with its previous close and simple return.

    ``prev_close_rate`` is the close of the pair's previous bar however many
    days back (null on the first bar). ``daily_return`` is
    close / previous - 1 as decimal(18,16), null when either close is null or
    the previous is 0. ``return_ratio`` keeps the unrounded value for the
    rules; from 100 on it does not fit ``daily_return``, which is null then.
    ``keys`` tell several series of a pair apart.
    """
    w = series_window(keys)
    cand = bars.select(
        "date", *keys,
        F.col("close").cast(schemas.PRICE).alias("close_rate"),
        F.lag("close").over(w).cast(schemas.PRICE).alias("prev_close_rate"),
    )
    ratio = F.try_divide(F.col("close_rate"), F.col("prev_close_rate")) - F.lit(1)
    cand = cand.withColumn("return_ratio", ratio)
    return cand.withColumn(
        "daily_return",
        F.when(F.abs(F.col("return_ratio")) < _RETURN_LIMIT,
               F.col("return_ratio").cast(schemas.RETURN)))


def valid_return_rule() -> dict[str, Column]:
    """Drop rule: a return may be null only where there is no previous close."""
    return {"valid_return": F.col("return_ratio").isNotNull() | F.col("prev_close_rate").isNull()}


def reasonable_return_rule() -> dict[str, Column]:
    """Fail rule: no kept return may reach the plausibility bound."""
    return {"reasonable_return": F.col("return_ratio").isNull()
            | (F.abs(F.col("return_ratio")) < F.lit(MAX_ABS_RETURN))}


def kept_returns(candidates: DataFrame) -> DataFrame:
    """Candidates that pass the drop rule (still with ``return_ratio``)."""
    return expect_drop(candidates, valid_return_rule())


def dropped_returns(candidates: DataFrame) -> DataFrame:
    """The candidates the drop rule removes: a null return after a close."""
    return violating_rows(candidates, valid_return_rule()).select(
        "date", "currency_pair", "close_rate", "prev_close_rate")


def return_fail_rows(candidates: DataFrame) -> DataFrame:
    """Kept candidates that break the plausibility rule; the returns table
    may publish only when this is empty."""
    return violating_rows(kept_returns(candidates), reasonable_return_rule()).select(
        "date", "currency_pair", "close_rate", "prev_close_rate", "daily_return")


def returns_table(kept: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """The declared returns columns and types, with comments and the run
    time (never null)."""
    stamp = processed_time if processed_time is not None else F.current_timestamp()
    out = kept.select("date", "currency_pair", "close_rate", "prev_close_rate", "daily_return",
                      stamp.alias("processed_time"))
    return enforce_schema(out, schemas.RETURNS, schemas.RETURN_COMMENTS)


def daily_returns(bars: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Validated daily returns of current bars (drop rule applied; the fail
    rule is checked when the table is published)."""
    return returns_table(kept_returns(return_candidates(bars)), processed_time)


def _sample_column(rows: int, days: int) -> Column:
    """This row and up to ``rows - 1`` earlier rows of the pair, limited to
    those no more than ``days`` days older; null returns keep their slot."""
    w = series_window().rowsBetween(-(rows - 1), Window.currentRow)
    entries = F.collect_list(F.struct(
        F.col("date").alias("d"),
        F.col("daily_return").alias("r"))).over(w)
    oldest = lookback_start(F.col("date"), days)
    return F.filter(entries, lambda e: e["d"] >= oldest)


def interpolated_quantile(sorted_values: Column, n: Column, level: float) -> Column:
    """Exact quantile of an ascending array: linear interpolation at
    position level * (n - 1); null for an empty array."""
    pos = F.lit(level) * (n - F.lit(1)).cast("double")
    lo = F.floor(pos)
    hi = F.ceil(pos)
    v_lo = F.get(sorted_values, lo.cast("int"))
    v_hi = F.get(sorted_values, hi.cast("int"))
    return F.when(n > 0, v_lo + (pos - lo.cast("double")) * (v_hi - v_lo))


def with_tail_quantiles(returns: DataFrame, levels: Sequence[float] = TAIL_LEVELS,
                        rows: int = SAMPLE_ROWS, days: int = SAMPLE_DAYS,
                        names: Sequence[str] = ("p05", "p95")) -> DataFrame:
    """Adds each row's lookback-sample quantiles and sample sizes.

    The sample is the newest ``rows`` rows of the pair dated at most ``days``
    days before the row, the row itself included: a ROWS frame gives the
    newest rows, and a filter on the collected dates applies the day bound
    (equal to taking the newest rows within the day bound, as dates are
    unique per pair).
    """
    sample = _sample_column(rows, days)
    sampled = returns.select("*", sample.alias("_sample"))
    values = F.array_sort(F.filter(F.transform("_sample", lambda e: e["r"].cast("double")),
                                   lambda v: v.isNotNull()))
    sized = sampled.select("*", values.alias("_values"),
                           F.size("_sample").alias("sample_rows"))
    n = F.size("_values")
    quantiles = [interpolated_quantile(F.col("_values"), n, level).alias(name)
                 for name, level in zip(names, levels)]
    out = sized.select("*", n.alias("sample_values"), *quantiles)
    return out.drop("_sample", "_values")


def tail_quantiles(returns: DataFrame, levels: Sequence[float] = TAIL_LEVELS,
                   rows: int = SAMPLE_ROWS, days: int = SAMPLE_DAYS) -> DataFrame:
    """Exact 5th and 95th percentiles of every return row's lookback sample."""
    q = with_tail_quantiles(returns.select("date", "currency_pair", "daily_return"),
                            levels, rows, days)
    return q.select("date", "currency_pair", "p05", "p95", "sample_rows", "sample_values")


def lookback_sample(returns: DataFrame, rows: int = SAMPLE_ROWS,
                    days: int = SAMPLE_DAYS) -> DataFrame:
    """Each return row's sample as rows: (t, s) pairs numbered from the
    newest s (rn = 1), with both returns."""
    sampled = returns.select("date", "currency_pair", "daily_return",
                             _sample_column(rows, days).alias("_sample"))
    exploded = sampled.select(
        "date", "currency_pair", "daily_return",
        F.posexplode(F.reverse("_sample")).alias("_pos", "_s"))
    return exploded.select(
        "date", "currency_pair",
        F.col("_s.d").alias("prev_date"),
        "daily_return",
        F.col("_s.r").alias("previous_daily_return"),
        (F.col("_pos") + 1).cast("int").alias("rn"))


def lookback_join(returns: DataFrame, rows: int = SAMPLE_ROWS,
                  days: int = SAMPLE_DAYS) -> DataFrame:
    """The sample as a range self-join, numbered and capped per row.

    Equivalent to ``lookback_sample``. The date band is turned into an
    equi-join on (pair, bucket) with buckets of ``days + 1`` days, so each row
    meets at most two buckets instead of the pair's whole history.
    """
    width = days + 1
    r = returns.select("date", "currency_pair", "daily_return")
    s = r.select(F.col("currency_pair"), F.col("date").alias("prev_date"),
                 F.col("daily_return").alias("previous_daily_return"),
                 F.floor(F.unix_date("date") / width).alias("_bucket"))
    t = r.select("*", F.explode(F.array_distinct(F.array(
        F.floor(F.unix_date(F.date_sub("date", days)) / width),
        F.floor(F.unix_date("date") / width)))).alias("_bucket"))
    j = t.join(s, ["currency_pair", "_bucket"]).where(
        F.col("prev_date").between(F.date_sub(F.col("date"), days), F.col("date")))
    rn = F.row_number().over(Window.partitionBy("date", "currency_pair")
                             .orderBy(F.desc("prev_date")))
    return (j.withColumn("rn", rn).where(F.col("rn") <= rows)
            .select("date", "currency_pair", "prev_date", "daily_return",
                    "previous_daily_return", F.col("rn").cast("int").alias("rn")))


def tail_quantiles_by_join(returns: DataFrame, levels: Sequence[float] = TAIL_LEVELS,
                           rows: int = SAMPLE_ROWS, days: int = SAMPLE_DAYS) -> DataFrame:
    """``tail_quantiles`` computed the other way: the range self-join sample
    grouped per row with Spark's exact ``percentile``."""
    sample = lookback_join(returns, rows, days)
    r = F.col("previous_daily_return").cast("double")
    q = sample.groupBy("date", "currency_pair").agg(
        F.percentile(r, list(levels)).alias("_q"),
        F.count(F.lit(1)).cast("int").alias("sample_rows"),
        F.count(r).cast("int").alias("sample_values"))
    return q.select("date", "currency_pair", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p95"), "sample_rows", "sample_values")


def rolling_volatility(returns: DataFrame, rows: int = SAMPLE_ROWS,
                       keys: Sequence[str] = ("currency_pair",)) -> DataFrame:
    """Sample standard deviation of returns over this and the ``rows - 1``
    preceding rows of the series, no calendar bound, not annualized."""
    w = series_window(keys).rowsBetween(-(rows - 1), Window.currentRow)
    return returns.select(
        *keys, "date",
        F.stddev_samp(F.col("daily_return").cast("double")).over(w).alias("volatility_30d"))
