"""VaR as it was first published, from the history of deliveries.

The figures of a date are published two days later, from what had landed by then.
Each delivered version of a bar therefore counts for the report dates between its
own arrival and that of the next version. One pass over the history finds them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.dates import lookback_start, utc_date
from tailrisk.functions.risk import directional_var, to_usd
from tailrisk.operators import series
from tailrisk.operators.risk import DEFAULT_START, report_from
from tailrisk.operators.series import (SAMPLE_DAYS, SAMPLE_ROWS, TAIL_LEVELS,
                                       interpolated_quantile)
from tailrisk.operators.upsert import BAR_TIEBREAK, latest_by_key, upsert_positions

# The figures of a date take in what lands before 00:00 UTC this many days later.
PUBLISHED_AFTER = 2


def first_report() -> Column:
    """The first report date that knows a delivery."""
    return F.date_sub(utc_date("ingestion_time"), PUBLISHED_AFTER - 1)


def closes_by_report(closes: DataFrame, start: str | dt.date = DEFAULT_START) -> DataFrame:
    """The closes behind each pair's figures of each report date, as then known:
    ``report``, ``currency_pair``, ``date``, ``close``.

    They are those of the lookback and the last one before it, which the oldest
    return needs. A bar stays needed until the lookback has passed the pair's next
    bar, or, if that one landed too late for some reports, the next punctual one.
    """
    versions = latest_by_key(closes.withColumn("_known", first_report()),
                             ["currency_pair", "date", "_known"], tiebreak=BAR_TIEBREAK)
    bars = versions.groupBy("currency_pair", "date").agg(
        F.sort_array(F.collect_list(F.struct("_known", "close"))).alias("_versions"))
    punctual = F.col("_versions")[0]["_known"] <= F.date_add("date", SAMPLE_DAYS + 1)
    later = (Window.partitionBy("currency_pair").orderBy(F.desc("date"))
             .rowsBetween(Window.unboundedPreceding, -1))
    # Without a later punctual bar, no later report has a return of its own.
    needed = F.coalesce(F.date_add(F.min(F.when(punctual, F.col("date"))).over(later),
                                   SAMPLE_DAYS), F.col("date"))
    spans = bars.withColumn("_needed", needed).select(
        "currency_pair", "date", "_needed", F.posexplode("_versions").alias("_i", "_v"),
        F.get("_versions", F.col("_i") + 1)["_known"].alias("_replaced"))
    first = F.greatest("date", "_v._known", F.lit(start).cast("date"))
    last = F.least("_needed", F.date_sub("_replaced", 1))
    return spans.select("currency_pair", "date", F.col("_v.close").alias("close"),
                        first.alias("_first"), last.alias("_last")).where("_first <= _last").select(
        F.explode(F.sequence("_first", "_last")).alias("report"), "currency_pair", "date", "close")


def quantiles_by_report(closes: DataFrame, start: str | dt.date = DEFAULT_START) -> DataFrame:
    """Tail quantiles and close of each pair on each report date, as first known;
    only where the date itself had a return by then."""
    keys = ("currency_pair", "report")
    kept = series.kept_returns(series.return_candidates(closes_by_report(closes, start), keys))
    sample = kept.where(F.col("date") >= lookback_start("report", SAMPLE_DAYS)).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("date", "daily_return", "close_rate")),
                     asc=False).alias("_sample"))
    newest = F.col("_sample")[0]
    values = F.array_sort(F.filter(
        F.transform(F.slice("_sample", 1, SAMPLE_ROWS), lambda r: r["daily_return"].cast("double")),
        lambda r: r.isNotNull()))
    found = sample.where(newest["date"] == F.col("report")).select(
        F.col("report").alias("date"), "currency_pair", newest["close_rate"].alias("close_rate"),
        values.alias("_values"))
    return found.select("date", "currency_pair", "close_rate", *[
        interpolated_quantile(F.col("_values"), F.size("_values"), level).alias(name)
        for level, name in zip(TAIL_LEVELS, ("p05", "p95"))])


def var_as_published(closes: DataFrame, position_rows: DataFrame,
                     start: str | dt.date = DEFAULT_START) -> DataFrame:
    """The dollar VaR of each date and pair from what had landed when the date was
    first published."""
    in_time = report_from(position_rows, start).where(first_report() <= F.col("date"))
    positions = upsert_positions(in_time, columns=["direction", "position_size"])
    known = positions.join(quantiles_by_report(closes, start), ["date", "currency_pair"])
    base = directional_var("position_size", "direction", "p05", "p95")
    return known.select("date", "currency_pair",
                        to_usd(base, "currency_pair", "close_rate").alias("var_95_usd"))


def restatements(published: DataFrame, current: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Both figures of every date and pair, and whether they differ; a row that only
    one version has counts as restated."""
    key = ["date", "currency_pair"]
    old = published.select(*key, F.struct("var_95_usd").alias("_old"))
    new = current.select(*key, F.struct("var_95_usd").alias("_new"))
    before, after = F.col("_old.var_95_usd"), F.col("_new.var_95_usd")
    same = before.eqNullSafe(after) | F.coalesce(
        F.abs(before - after) <= rel_tol * F.greatest(F.abs(before), F.abs(after)), F.lit(False))
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return old.join(new, key, "full_outer").select(
        *key, before.alias("var_95_usd_published"), after.alias("var_95_usd_current"),
        (~(in_both & same)).alias("restated"))
