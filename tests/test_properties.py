"""Properties of the VaR chain on generated made-up series: input order
and repeated rows change nothing, VaR is linear in size, and later data
never changes an earlier fact row."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import bars_df, positions_df
from tailrisk.operators import risk, series, upsert

D0 = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1, 6, 0)
START = D0 + dt.timedelta(days=5)

moves = st.lists(st.integers(min_value=-90, max_value=90), min_size=12, max_size=40)
sides = st.lists(st.sampled_from(["LONG", "SHORT", "FLAT", "long"]), min_size=40, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _series(steps):
    close, rows = 1.0, []
    for i, step in enumerate(steps):
        if i % 7 == 5:  # no bar on one weekday
            continue
        close = round(close * (1 + step / 10_000), 6)
        rows.append((D0 + dt.timedelta(days=i), "EURUSD", close))
    return rows


def _positions(days, directions, size=1_000.0):
    return [(D0 + dt.timedelta(days=i), "EURUSD", "spot", directions[i], size, T0)
            for i in range(days)]


def _fact(spark, bar_rows, position_rows):
    staged = (bars_df(spark, bar_rows).withColumn("ingestion_time", F.lit(T0))
              .withColumn("source_file", F.lit("rates.json")))
    bars = upsert.upsert_rate_bars(staged)
    raw = positions_df(spark, position_rows)
    return risk.var_fact(upsert.upsert_positions(raw), series.daily_returns(bars), start=START)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(steps=moves, directions=sides)
def test_order_and_repeats_change_nothing(spark, steps, directions):
    bars = _series(steps)
    positions = _positions(len(steps), directions)
    base = _rows(_fact(spark, bars, positions))
    shuffled = _rows(_fact(spark, list(reversed(bars)) + bars[:3],
                           list(reversed(positions)) + positions[:4]))
    assert base == shuffled


@SETTINGS
@given(steps=moves, directions=sides, k=st.sampled_from([2.0, 0.5, 10.0]))
def test_var_is_linear_in_size(spark, steps, directions, k):
    bars = _series(steps)
    one = {(r.date, r.currency_pair): r for r in
           _fact(spark, bars, _positions(len(steps), directions)).collect()}
    scaled = {(r.date, r.currency_pair): r for r in
              _fact(spark, bars, _positions(len(steps), directions, 1_000.0 * k)).collect()}
    assert one.keys() == scaled.keys()
    for key, row in one.items():
        other = scaled[key]
        for col in ("var_95_base_currency", "var_95_usd"):
            a, b = getattr(row, col), getattr(other, col)
            assert (a is None and b is None) or abs(b - k * a) <= 1e-9 * max(1.0, abs(b))
        assert row.p05 is None or row.p05 <= row.p95


@SETTINGS
@given(steps=moves, directions=sides)
def test_later_data_never_changes_earlier_rows(spark, steps, directions):
    bars = _series(steps)
    cut = D0 + dt.timedelta(days=len(steps) // 2)
    positions = _positions(len(steps), directions)
    early = _fact(spark, [b for b in bars if b[0] <= cut], [p for p in positions if p[0] <= cut])
    full = _fact(spark, bars, positions).where(f"date <= DATE '{cut.isoformat()}'")
    assert _rows(early) == _rows(full)
