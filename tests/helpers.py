"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tailrisk import schemas

D0 = dt.date(2025, 1, 1)


def day(n: int, base: dt.date = D0) -> dt.date:
    return base + dt.timedelta(days=n)


def bars_df(spark, rows):
    """rows: (date, pair, close) with close a number or None."""
    data = [(d, p, None if c is None else Decimal(str(c))) for d, p, c in rows]
    return spark.createDataFrame(data, "date date, currency_pair string, close decimal(18,6)")


def returns_df(spark, rows):
    """rows: (date, pair, daily_return) -> returns with close_rate 1."""
    data = [(d, p, None if r is None else Decimal(str(r)), Decimal("1")) for d, p, r in rows]
    return spark.createDataFrame(
        data, "date date, currency_pair string, daily_return decimal(18,16), "
              "close_rate decimal(18,6)")


def positions_df(spark, rows):
    """rows: (date, pair, desk, direction, size, ingestion_time[, source_file])."""
    data = []
    for r in rows:
        d, p, desk, direction, size, ts = r[:6]
        src = r[6] if len(r) > 6 else f"{d}_{desk}_positions.json"
        data.append((d, p, desk, direction, size, src, ts, None))
    return spark.createDataFrame(data, schemas.RAW_POSITIONS)


def fact_df(spark, rows):
    """rows: dicts with some fact columns; the others are null."""
    cols = schemas.FACT_COLUMNS
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(
        data, "date date, currency_pair string, desk string, position_size double, "
              "direction string, p05 double, p95 double, var_95_base_currency double, "
              "var_95_usd double, volatility_30d double, current_rate decimal(18,6)")
