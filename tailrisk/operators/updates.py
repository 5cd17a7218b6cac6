"""What each daily update would have seen and published.

An update knows every document landed up to and including its day. It publishes
returns only if none of them, over the whole history it knows, is implausible. The
log comes from one pass: each pair's delivered closes are replayed in the order they
landed, which gives steps that hold from one update until the pair's next change.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.dates import utc_date
from tailrisk.operators.bars import stage_closes
from tailrisk.operators.series import MAX_ABS_RETURN
from tailrisk.operators.upsert import BAR_TIEBREAK, latest_by_key

_LIMIT = Decimal(str(MAX_ABS_RETURN))


def landing_days(files: DataFrame) -> DataFrame:
    """The days on which files landed, one update each."""
    return files.select(utc_date("ingestion_time").alias("run_date")).distinct()


def _judged(close: Decimal | None, previous: Decimal | None) -> tuple[bool, bool]:
    """Whether a bar's return is implausible, and whether the returns table keeps
    it: it drops a return that is missing although there is a previous close."""
    missing = close is None or not previous
    wild = not missing and abs(close - previous) >= _LIMIT * abs(previous)
    return wild, previous is None or not missing


def _replay(versions: pa.Table) -> pa.Table:
    """One pair's violations and last kept date after each update that brought it
    new closes. A new close is judged again together with the bar after it."""
    closes, dates, wild, kept, steps = {}, [], set(), set(), []
    rows = sorted(versions.to_pylist(), key=itemgetter("run_date"))
    for run_date, landed in groupby(rows, key=itemgetter("run_date")):
        changed = {row["date"]: row["close"] for row in landed}
        for date in changed.keys() - closes.keys():
            insort(dates, date)
        closes |= changed
        following = {dates[i] for i in (bisect_right(dates, d) for d in changed) if i < len(dates)}
        for date in changed.keys() | following:
            place = bisect_left(dates, date)
            previous = closes[dates[place - 1]] if place else None
            is_wild, is_kept = _judged(closes[date], previous)
            (wild.add if is_wild else wild.discard)(date)
            (kept.add if is_kept else kept.discard)(date)
        steps.append({"currency_pair": rows[0]["currency_pair"], "run_date": run_date,
                      "violations": len(wild),
                      "last_kept": next((d for d in reversed(dates) if d in kept), None)})
    return pa.Table.from_pylist(steps, pa.schema([
        ("currency_pair", pa.string()), ("run_date", pa.date32()),
        ("violations", pa.int64()), ("last_kept", pa.date32())]))


def violation_steps(documents: DataFrame) -> DataFrame:
    """Per pair and update that changed it: the implausible returns in the pair's
    whole history as then known, and the last date that the returns table keeps.

    Only the last close that an update brought for a date is replayed, so a pair's
    group is bounded by the calendar, however often files repeat it.
    """
    closes = stage_closes(documents).withColumn("run_date", utc_date("ingestion_time"))
    versions = latest_by_key(closes, ["currency_pair", "date", "run_date"], tiebreak=BAR_TIEBREAK)
    return (versions.select("currency_pair", "date", "run_date", "close").groupBy("currency_pair")
            .applyInArrow(_replay, "currency_pair string, run_date date, violations bigint, "
                                   "last_kept date"))


def update_outcomes(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """For each ``run_date`` of ``updates``: the violations it finds, whether it
    publishes, and the last date in the published returns afterwards. An update
    that is held back leaves them as they were."""
    last_run = updates.select(F.max("run_date")).scalar()
    until = F.lead("run_date").over(Window.partitionBy("currency_pair").orderBy("run_date"))
    steps = violation_steps(documents).withColumn("_until", F.coalesce(F.date_sub(until, 1),
                                                                       last_run))
    # A step counts on every day until the pair's next one: a row per pair and day.
    daily = steps.select("violations", "last_kept",
                         F.explode(F.sequence("run_date", "_until")).alias("run_date"))
    known = daily.groupBy("run_date").agg(F.sum("violations").alias("violations"),
                                          F.max("last_kept").alias("last_kept"))
    found = updates.select("run_date").join(known, "run_date", "left").select(
        "run_date", F.coalesce("violations", F.lit(0)).alias("violations"), "last_kept")
    # One row per day is left, so a single ordered window is small.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    published = F.col("violations") == 0
    latest = F.last(F.when(published, F.struct("last_kept")), ignorenulls=True).over(so_far)
    return found.select("run_date", "violations", published.alias("published"),
                        latest["last_kept"].alias("published_through"))


def update_log(documents: DataFrame) -> DataFrame:
    """One row per day on which documents landed: how many, how many of them were
    unreadable, and what the day's update did."""
    landed = documents.groupBy(utc_date("ingestion_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("files"), F.count("unreadable_text").alias("unreadable_files"))
    outcomes = update_outcomes(documents, landed)
    return landed.join(outcomes, "run_date").select(
        "run_date", "files", "unreadable_files", "violations", "published", "published_through")


def known_to_last_publication(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The files that the last publishing update knew; none before the first."""
    last = outcomes.where("published").select(F.max("run_date")).scalar()
    return files.where(utc_date("ingestion_time") <= last)
