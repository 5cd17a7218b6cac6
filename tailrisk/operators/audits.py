"""Data audits: inputs the VaR chain silently drops, collapses or mis-values,
and the state of the rate history that decides what to fetch next.

Each audit aggregates before it joins or shuffles wide rows: raw positions
are reduced per key on the map side first, and only the reduced rows meet
the (small) instrument or bar keys. Joins are left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.dates import MS_PER_DAY, business_date, epoch_ms_to_date, utc_date
from tailrisk.functions.pairs import is_cross_pair, ticker_to_pair
from tailrisk.operators import series
from tailrisk.operators.risk import DEFAULT_START, report_from

KEY = ["date", "currency_pair"]
POSITION_COLUMNS = ["date", "currency_pair", "desk", "direction", "position_size"]
DIRECTIONS = ("LONG", "SHORT", "FLAT")


def unmatched_positions(positions: DataFrame, bars: DataFrame,
                        start: str | dt.date = DEFAULT_START) -> DataFrame:
    """Current positions from ``start`` that get no fact row: ``no_bar``
    when the key has no current bar, else ``no_return`` (the bar's return
    was dropped). Every bar is a return candidate, so one join against the
    candidates with their keep flag answers both questions."""
    candidates = series.return_candidates(bars)
    kept = series.valid_return_rule()["valid_return"]
    keys = candidates.select(*KEY, F.coalesce(kept, F.lit(False)).alias("_has_return"))
    p = report_from(positions, start).select(*POSITION_COLUMNS)
    j = p.join(keys, KEY, "left").where(~F.coalesce(F.col("_has_return"), F.lit(False)))
    reason = F.when(F.col("_has_return").isNull(), F.lit("no_bar")).otherwise(F.lit("no_return"))
    return j.select(*POSITION_COLUMNS, reason.alias("reason"))


def desk_key_collisions(position_rows: DataFrame) -> DataFrame:
    """(date, pair) keys reported by two or more distinct desks."""
    rows = position_rows.where(F.col("date").isNotNull() & F.col("currency_pair").isNotNull()
                               & F.col("desk").isNotNull())
    # Distinct desks per key first (map-side), then count per key.
    desks = rows.select(*KEY, "desk").distinct()
    counted = desks.groupBy(*KEY).agg(F.count(F.lit(1)).alias("desk_count"))
    return counted.where(F.col("desk_count") >= 2)


def cross_pair_positions(positions: DataFrame) -> DataFrame:
    """Current positions whose pair neither starts nor ends with USD."""
    return positions.where(is_cross_pair("currency_pair")).select(*POSITION_COLUMNS)


def invalid_directions(positions: DataFrame) -> DataFrame:
    """Current positions whose direction is not exactly LONG, SHORT or FLAT."""
    ok = F.col("direction").isin(*DIRECTIONS)
    return positions.where(~F.coalesce(ok, F.lit(False))).select(*POSITION_COLUMNS)


def suspect_position_sizes(positions: DataFrame) -> DataFrame:
    """Current positions with a negative size, a non-zero flat size or no
    size; the first matching issue in that order."""
    size = F.col("position_size")
    issue = (F.when(size < 0, F.lit("negative"))
             .when((F.col("direction") == F.lit("FLAT")) & (size != 0), F.lit("flat_not_zero"))
             .when(size.isNull(), F.lit("missing")))
    return positions.select(*POSITION_COLUMNS, issue.alias("issue")).where(
        F.col("issue").isNotNull())


# A size this many times the pair's configured base size is taken as a
# units error (for example thousands entered as units).
OVERSIZE_FACTOR = 100.0


def oversized_positions(positions: DataFrame, instruments: DataFrame,
                        factor: float = OVERSIZE_FACTOR) -> DataFrame:
    """Current positions whose absolute size exceeds ``factor`` times the
    configured base size of their pair (exact pair match), with the ratio."""
    inst = instruments.select("currency_pair", "base_size")
    j = positions.select(*POSITION_COLUMNS).join(inst, "currency_pair", "inner")
    ratio = F.try_divide(F.abs(F.col("position_size")), F.col("base_size"))
    return j.where(ratio > F.lit(factor)).select(
        *POSITION_COLUMNS, "base_size", ratio.alias("size_ratio"))


def unlisted_position_pairs(position_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Pair texts in delivered positions that match no configured pair."""
    counts = (position_rows.where(F.col("currency_pair").isNotNull())
              .groupBy("currency_pair").agg(F.count(F.lit(1)).alias("row_count")))
    return counts.join(instruments.select("currency_pair"), "currency_pair", "left_anti")


def duplicate_position_rows(position_rows: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, identical in every column.

    Nearly all rows differ, so counting them before they are dealt out would
    only hold a whole input split in memory. They are dealt first.
    """
    cols = position_rows.columns
    # Grouping normalises doubles; dealt by those too, rows would be dealt twice.
    dealt = position_rows.repartition(*(c for c, kind in position_rows.dtypes if kind != "double"))
    return (dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def position_restatements(position_rows: DataFrame) -> DataFrame:
    """Position keys delivered in two or more files, with how late the last
    delivery came (days from the position date to the UTC date of the last
    file time)."""
    rows = position_rows.where(F.col("date").isNotNull() & F.col("currency_pair").isNotNull())
    # One row per key and file first, so exact repeats cost nothing later.
    files = rows.groupBy(*KEY, "source_file").agg(
        F.min("ingestion_time").alias("_first"), F.max("ingestion_time").alias("_last"))
    per_key = files.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("_first").alias("first_ingestion_time"),
        F.max("_last").alias("last_ingestion_time"))
    return per_key.where(F.col("file_count") >= 2).select(
        *KEY, "file_count", "first_ingestion_time", "last_ingestion_time",
        F.datediff(utc_date("last_ingestion_time"), F.col("date")).alias("late_days"))


def rate_restatements(staged_bars: DataFrame) -> DataFrame:
    """Bars delivered in versions with at least two distinct non-null
    closes: the number of versions, the first and the winning close."""
    rows = staged_bars.where(F.col("date").isNotNull() & F.col("currency_pair").isNotNull())
    per_key = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("close").alias("_lo"), F.max("close").alias("_hi"),
        F.min_by("close", "ingestion_time").alias("first_close"),
        F.max_by("close", "ingestion_time").alias("latest_close"),
        F.min("ingestion_time").alias("first_ingestion_time"),
        F.max("ingestion_time").alias("latest_ingestion_time"))
    return per_key.where(F.col("_lo") < F.col("_hi")).select(
        *KEY, "versions", "first_close", "latest_close", "first_ingestion_time",
        "latest_ingestion_time")


def offgrid_bar_times(raw_rates: DataFrame) -> DataFrame:
    """Delivered bars whose time is not midnight UTC."""
    bars = raw_rates.select("source_file", ticker_to_pair("ticker").alias("currency_pair"),
                            F.explode("results").alias("bar"))
    t = F.col("bar.t")
    return bars.where(t.isNotNull() & (F.pmod(t, F.lit(MS_PER_DAY)) != 0)).select(
        "source_file", "currency_pair", t.alias("t"), epoch_ms_to_date(t).alias("bar_date"))


def high_water_mark(bars: DataFrame) -> DataFrame:
    """The latest bar date over all pairs (null when there is no bar)."""
    return bars.agg(F.max("date").alias("high_water_mark"))


def stale_pairs(bars: DataFrame) -> DataFrame:
    """Pairs whose latest bar is older than the table-wide latest date."""
    latest = bars.groupBy("currency_pair").agg(F.max("date").alias("latest_date"))
    # The window sees one row per pair.
    overall = F.max("latest_date").over(Window.partitionBy(F.lit(1)))
    return latest.withColumn("_newest", overall).where("latest_date < _newest").select(
        "currency_pair", "latest_date",
        F.datediff("_newest", "latest_date").alias("lag_days"))


def pair_bar_coverage(bars: DataFrame) -> DataFrame:
    """Per pair: span, number of bars, Sunday bars, null closes and the
    largest gap in days between consecutive bars."""
    w = Window.partitionBy("currency_pair").orderBy("date")
    gaps = bars.select("currency_pair", "date", "close",
                       F.datediff(F.col("date"), F.lag("date").over(w)).alias("_gap"))
    return gaps.groupBy("currency_pair").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.dayofweek("date") == 1).alias("sunday_bars"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.max("_gap").cast("int").alias("max_gap_days"))


def instruments_without_bars(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Configured pairs with no current bar at all."""
    pairs = bars.select("currency_pair").distinct()
    return instruments.join(pairs, "currency_pair", "left_anti").select(
        "currency_pair", "listed_on")


def run_date(zone: str = "Europe/Madrid") -> Column:
    """Today as the calendar date of the run instant in ``zone``."""
    return business_date(F.current_timestamp(), zone)


def fetch_ranges(instruments: DataFrame, bars: DataFrame, today: Column | None = None) -> DataFrame:
    """Per configured pair: from the table-wide high-water mark (inclusive,
    so the last day is fetched again) through today."""
    today = today if today is not None else run_date()
    hwm = bars.select(F.max("date")).scalar()
    return instruments.select("currency_pair", hwm.alias("from_date"),
                              today.cast("date").alias("to_date"))


def fetch_ranges_per_pair(instruments: DataFrame, bars: DataFrame,
                          today: Column | None = None) -> DataFrame:
    """Per configured pair: from its own latest bar date (or its listing
    date when it has none) through today."""
    today = today if today is not None else run_date()
    own = bars.groupBy("currency_pair").agg(F.max("date").alias("_latest"))
    return instruments.join(own, "currency_pair", "left").select(
        "currency_pair", F.coalesce("_latest", "listed_on").alias("from_date"),
        today.cast("date").alias("to_date"))


SATURDAY = 7


def backfill_ranges(instruments: DataFrame, bar_dates: DataFrame) -> DataFrame:
    """Per configured pair, the runs of expected dates without a bar.

    Dates are expected from the pair's listing through the latest bar date of the
    whole table, on the weekdays on which the pair ever has a bar (for a pair
    without any, on every day but Saturday). Only a held date ends a run, so one
    range spans a weekend.
    """
    last = bar_dates.select(F.max("date")).scalar()
    held = bar_dates.select(*KEY).distinct()
    weekdays = held.groupBy("currency_pair").agg(
        F.collect_set(F.dayofweek("date")).alias("_weekdays"))
    calendar = (instruments.where(F.col("listed_on") <= last)
                .join(weekdays, "currency_pair", "left")
                .select("currency_pair", "_weekdays",
                        F.explode(F.sequence("listed_on", last)).alias("date")))
    weekday = F.dayofweek("date")
    expected = calendar.where(F.coalesce(F.array_contains("_weekdays", weekday),
                                         weekday != SATURDAY))
    marked = expected.join(held.withColumn("_held", F.lit(1)), KEY, "left")
    so_far = Window.partitionBy("currency_pair").orderBy("date")
    runs = marked.withColumn("_run", F.count("_held").over(so_far)).where(F.col("_held").isNull())
    return runs.groupBy("currency_pair", "_run").agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"),
        F.count(F.lit(1)).alias("missing_days")).drop("_run")
