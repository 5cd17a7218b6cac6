"""Date expressions that do not depend on the session time zone.

Bar dates and lineage dates are UTC calendar dates. They are computed from the
epoch count directly, so a session set to any zone gives the same dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_date(t: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds bar time; null stays null."""
    days = F.floor(_col(t) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (an instant)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def business_date(ts: Column | str, zone: str = "Europe/Madrid") -> Column:
    """Calendar date of an instant in a named zone (the desk's business day).

    ``from_utc_timestamp`` shifts the epoch count by the zone's offset at that
    instant; the day is then read off the shifted count, not the session zone.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_from_unix_date(F.floor(local_micros / F.lit(US_PER_DAY)).cast("int"))


def lookback_start(d: Column | str, days: int = 35) -> Column:
    """First date of a lookback that reaches ``days`` calendar days back."""
    return F.date_sub(_col(d), days)


def to_day(d: Column | str) -> Column:
    """A date or timestamp truncated to its calendar day, typed as date."""
    return F.to_date(_col(d))
