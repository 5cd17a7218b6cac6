"""The VaR fact and its report datasets on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bars_df, fact_df, positions_df
from tailrisk.operators import audits, reports, risk, series

T = dt.datetime(2025, 1, 1, 6, 0, 0)


def _fact(spark, bar_rows, position_rows, start):
    bars = bars_df(spark, bar_rows)
    return risk.var_fact(positions_df(spark, position_rows), series.daily_returns(bars),
                         start=start)


def test_history_before_start_feeds_quantiles_but_not_volatility(spark):
    d = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    bars = [(x, "EURUSD", 1 + 0.01 * (i % 3)) for i, x in enumerate(d)]
    positions = [(x, "EURUSD", "spot", "LONG", 100.0, T) for x in d]
    fact = _fact(spark, bars, positions, d[3]).orderBy("date").collect()
    assert [r.date for r in fact] == d[3:]
    assert fact[0].p05 is not None and fact[0].volatility_30d is None
    assert fact[1].volatility_30d is not None


def test_position_without_bar_and_bar_without_position(spark):
    fri, sat, sun, mon = (dt.date(2025, 1, 3), dt.date(2025, 1, 4), dt.date(2025, 1, 5),
                          dt.date(2025, 1, 6))
    bars = [(fri, "EURUSD", 1.00), (sun, "EURUSD", 1.02), (mon, "EURUSD", 1.03)]
    positions = [(d, "EURUSD", "spot", "LONG", 100.0, T) for d in (fri, sat, mon)]
    fact = _fact(spark, bars, positions, fri).orderBy("date").collect()
    assert [r.date for r in fact] == [fri, mon]
    # Sunday's return (0.02) is in Monday's sample next to Monday's own ...
    monday = 1.03 / 1.02 - 1
    assert fact[1].p95 == pytest.approx(monday + 0.95 * (0.02 - monday), rel=1e-9)
    # ... but volatility runs over fact rows only: Friday's null and Monday's return.
    assert fact[1].volatility_30d is None


def test_var_and_usd_conversion_in_fact(spark):
    d0, d1 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    bars = [(d0, "EURUSD", 1.00), (d1, "EURUSD", 1.10), (d0, "USDJPY", 100), (d1, "USDJPY", 90)]
    positions = [(d1, "EURUSD", "spot", "LONG", 1000.0, T),
                 (d1, "USDJPY", "spot", "SHORT", 1000.0, T)]
    rows = {r.currency_pair: r for r in _fact(spark, bars, positions, d1).collect()}
    eur = rows["EURUSD"]
    assert eur.var_95_base_currency == pytest.approx(1000 * 0.1)
    assert eur.var_95_usd == pytest.approx(1000 * 0.1 * 1.1)
    jpy = rows["USDJPY"]
    assert jpy.var_95_base_currency == pytest.approx(100.0) == jpy.var_95_usd
    assert jpy.current_rate == Decimal("90.000000")


def _snapshot_fact(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    return fact_df(spark, [
        dict(date=d2, currency_pair="EURUSD", desk="spot", position_size=1_000_000.0,
             direction="LONG", var_95_usd=10.0, var_95_base_currency=9.0,
             volatility_30d=0.01, current_rate=Decimal("1.10")),
        dict(date=d2, currency_pair="USDJPY", desk="spot", position_size=1_000_000.0,
             direction="SHORT", var_95_usd=20.0, var_95_base_currency=20.0,
             volatility_30d=0.02, current_rate=Decimal("150")),
        dict(date=d1, currency_pair="GBPUSD", desk="spot", position_size=5.0,
             direction="LONG", var_95_usd=99.0, volatility_30d=0.5,
             current_rate=Decimal("1.3")),
    ])


def test_stress_is_gross_and_converted(spark):
    fact = _snapshot_fact(spark)
    assert reports.stress_scenario(fact).first()[0] == pytest.approx(21_000)
    by_pair = {r[0]: r[1] for r in reports.stress_by_pair(fact).collect()}
    assert by_pair == pytest.approx({"EURUSD": 11_000, "USDJPY": 10_000})


def test_portfolio_is_a_plain_sum_and_lagging_pair_drops_out(spark):
    fact = _snapshot_fact(spark)
    assert reports.portfolio_var(fact).first()[0] == pytest.approx(30.0)
    assert {r.currency_pair for r in reports.latest_snapshot(fact).collect()} == \
        {"EURUSD", "USDJPY"}
    recency = {r.currency_pair: r.days_ago for r in reports.daily_var(fact).collect()}
    assert recency["GBPUSD"] == 1
    per_pair = {r.currency_pair for r in reports.current_var_per_pair_latest(fact).collect()}
    assert per_pair == {"EURUSD", "USDJPY", "GBPUSD"}


def test_volatility_trend_sums_and_mean_averages(spark):
    report = reports.daily_var(_snapshot_fact(spark))
    trend = {r.date: r.volatility_30d for r in reports.volatility_trend(report).collect()}
    assert trend[dt.date(2025, 1, 2)] == pytest.approx(0.03)
    mean = {r.date: r.volatility_30d for r in
            reports.volatility_trend(report, lo=1, mean=True).collect()}
    assert mean[dt.date(2025, 1, 2)] == pytest.approx(0.015)


def test_equal_var_gets_distinct_ranks_in_pair_order(spark):
    d = dt.date(2025, 1, 2)
    fact = fact_df(spark, [dict(date=d, currency_pair=p, desk="spot", var_95_usd=5.0)
                           for p in ("USDJPY", "EURUSD")] +
                   [dict(date=d, currency_pair="GBPUSD", desk="spot", var_95_usd=None)])
    ranks = [(r.currency_pair, r.var_rank) for r in
             reports.current_var(fact).orderBy("var_rank").collect()]
    assert ranks == [("EURUSD", 1), ("USDJPY", 2), ("GBPUSD", 3)]
    order = [r.currency_pair for r in reports.risk_concentration(reports.current_var(fact)).collect()]
    assert order[-1] == "GBPUSD"


def test_var_delta_labels(spark):
    days = [dt.date(2025, 1, i) for i in range(1, 6)]
    totals = [100.0, 110.0, 99.0, 99.0, 0.0]
    fact = fact_df(spark, [dict(date=d, currency_pair="EURUSD", desk="spot", var_95_usd=v)
                           for d, v in zip(days, totals)] +
                   [dict(date=dt.date(2025, 1, 6), currency_pair="EURUSD", desk="spot",
                         var_95_usd=5.0)])
    rows = reports.var_delta(fact).orderBy("date").collect()
    assert [r.var_change_display for r in rows] == \
        [None, "↑ +10.0%", "↓ -10.0%", "→ 0.0%", "↓ -100.0%", None]
    assert [r.days_ago for r in rows] == [6, 5, 4, 3, 2, 1]
    assert reports.latest_var_change(reports.var_delta(fact)).collect()[0][0] is None


def test_fetch_ranges_global_and_per_pair(spark):
    bars = bars_df(spark, [(dt.date(2025, 1, 10), "EURUSD", 1.0),
                           (dt.date(2025, 1, 8), "GBPUSD", 1.0)])
    inst = spark.createDataFrame(
        [("EURUSD", 1.0, dt.date(2024, 1, 1)), ("GBPUSD", 1.0, dt.date(2024, 1, 1)),
         ("USDCHF", 1.0, dt.date(2025, 1, 3))],
        "currency_pair string, base_size double, listed_on date")
    today = F.lit(dt.date(2025, 1, 11))
    glob = {r.currency_pair: r.from_date for r in audits.fetch_ranges(inst, bars, today).collect()}
    assert set(glob.values()) == {dt.date(2025, 1, 10)}
    own = {r.currency_pair: r.from_date for r in
           audits.fetch_ranges_per_pair(inst, bars, today).collect()}
    assert own == {"EURUSD": dt.date(2025, 1, 10), "GBPUSD": dt.date(2025, 1, 8),
                   "USDCHF": dt.date(2025, 1, 3)}
    empty = bars.where(F.lit(False))
    assert {r.from_date for r in audits.fetch_ranges(inst, empty, today).collect()} == {None}


def test_kupiec_statistic_and_breaches(spark):
    import math

    from tailrisk.operators.backtest import kupiec_lr, var_backtest

    df = spark.createDataFrame([(100, 5), (100, 10), (50, 0), (0, 0)], "n long, x long")
    got = [r[0] for r in df.select(kupiec_lr(F.col("n"), F.col("x"))).collect()]
    expected_10 = -2 * ((90 * math.log(0.95) + 10 * math.log(0.05))
                        - (90 * math.log(0.9) + 10 * math.log(0.1)))
    assert got[0] == pytest.approx(0.0, abs=1e-12)
    assert got[1] == pytest.approx(expected_10)
    assert got[2] == pytest.approx(-2 * 50 * math.log(0.95))
    assert got[3] is None

    d = [dt.date(2025, 1, i) for i in (1, 2, 3)]
    fact = fact_df(spark, [
        dict(date=d[0], currency_pair="EURUSD", desk="spot", position_size=100.0,
             direction="LONG", var_95_base_currency=1.0),
        dict(date=d[1], currency_pair="EURUSD", desk="spot", position_size=100.0,
             direction="SHORT", var_95_base_currency=1.0),
        dict(date=d[2], currency_pair="EURUSD", desk="spot", position_size=100.0,
             direction="LONG", var_95_base_currency=1.0)])
    from helpers import returns_df
    rets = returns_df(spark, [(d[0], "EURUSD", 0.0), (d[1], "EURUSD", -0.02),
                              (d[2], "EURUSD", 0.005)])
    row = var_backtest(fact, rets).first()
    # Day 1 long loses 2 > 1 (breach); day 2 short loses 0.5 (no breach);
    # day 3 has no next return.
    assert (row.observations, row.breaches) == (2, 1)
    assert row.breach_rate == pytest.approx(0.5)


def test_desk_collapse_gap(spark):
    d = dt.date(2025, 1, 2)
    pair_fact = fact_df(spark, [dict(date=d, currency_pair="EURUSD", desk="b", var_95_usd=7.0),
                                dict(date=d, currency_pair="GBPUSD", desk="a", var_95_usd=1.0)])
    desk_fact = fact_df(spark, [dict(date=d, currency_pair="EURUSD", desk="a", var_95_usd=5.0),
                                dict(date=d, currency_pair="EURUSD", desk="b", var_95_usd=7.0),
                                dict(date=d, currency_pair="GBPUSD", desk="a", var_95_usd=1.0)])
    rows = reports.desk_collapse_gap(pair_fact, desk_fact).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.currency_pair, row.desks, row.kept_desk) == ("EURUSD", 2, "b")
    assert row.var_95_usd_gap == pytest.approx(5.0)


def test_oversized_positions(spark):
    from helpers import positions_df
    from tailrisk.operators import audits

    t = dt.datetime(2025, 1, 2, 5, 0)
    d = dt.date(2025, 1, 2)
    positions = positions_df(spark, [(d, "EURUSD", "spot", "LONG", 15_000_000_000.0, t),
                                     (d, "USDJPY", "spot", "SHORT", 12_000_000.0, t),
                                     (d, "eurusd", "spot", "LONG", 9e12, t)])
    inst = spark.createDataFrame([("EURUSD", 15_000_000.0, d), ("USDJPY", 10_000_000.0, d)],
                                 "currency_pair string, base_size double, listed_on date")
    rows = audits.oversized_positions(positions, inst).collect()
    assert [(r.currency_pair, r.size_ratio) for r in rows] == [("EURUSD", 1000.0)]
