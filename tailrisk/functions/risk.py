"""VaR, currency conversion, stress and change-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def directional_var(size: Column | str, direction: Column | str,
                    p05: Column | str, p95: Column | str) -> Column:
    """One-day VaR of a position in its base currency.

    A long position loses in the lower tail, a short one in the upper tail;
    both are reported as positive amounts. Direction must match exactly;
    anything else (FLAT, other spellings, null) carries no VaR.
    """
    d = _col(direction)
    return (F.when(d == F.lit("LONG"), _col(size) * F.abs(_col(p05)))
            .when(d == F.lit("SHORT"), _col(size) * F.abs(_col(p95)))
            .otherwise(F.lit(0.0)))


def to_usd(amount: Column, pair: Column | str, rate: Column | str) -> Column:
    """Converts a base-currency amount to US dollars.

    Pairs starting with USD already have USD as base. Every other pair is taken
    to be quoted in USD, so the amount is multiplied by the day's close.
    """
    p = _col(pair)
    return F.when(p.startswith("USD"), amount).otherwise(amount * _col(rate).cast("double"))


def stress_term(size: Column | str, pair: Column | str, rate: Column | str,
                shock: float = 0.01) -> Column:
    """Gross USD loss of one position under a ``shock`` rate move; direction
    is ignored, so nothing nets."""
    return to_usd(_col(size) * F.lit(shock), pair, rate)


def change_label(delta: Column | str) -> Column:
    """Display text of a relative change: an arrow, the percentage with one
    decimal (rounded half up), then ``%``; null when the change is null."""
    d = _col(delta)
    pct = (d * F.lit(100.0)).cast("decimal(38,1)").cast("string")
    arrow = (F.when(d > 0, F.lit("↑ +"))
             .when(d < 0, F.lit("↓ "))
             .otherwise(F.lit("→ ")))
    return F.when(d.isNotNull(), F.concat(arrow, pct, F.lit("%")))
