"""Diversified VaR, VaR as first published, holes in the history, repaired positions
and the fact stored by month, with expected rows written by hand."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bars_df, day, fact_df, positions_df, returns_df
from tailrisk import schemas
from tailrisk.operators import as_published, audits, cleaning, portfolio, reports, risk, series
from tailrisk.plans import risk_jobs
from tailrisk.sources import tables


def test_opposite_positions_offset_each_other(spark):
    fact = fact_df(spark, [
        {"date": day(2), "currency_pair": "EURUSD", "direction": "LONG", "position_size": 100.0,
         "current_rate": Decimal(2), "var_95_usd": 7.0},
        {"date": day(2), "currency_pair": "USDJPY", "direction": "SHORT", "position_size": 200.0,
         "current_rate": Decimal(150), "var_95_usd": 5.0},
        {"date": day(2), "currency_pair": "GBPUSD", "direction": "long", "position_size": 900.0,
         "current_rate": Decimal(1), "var_95_usd": None},
    ])
    returns = returns_df(spark, [
        (day(-40), "EURUSD", "0.5"), (day(0), "EURUSD", "0.01"), (day(0), "USDJPY", "0.01"),
        (day(1), "EURUSD", "-0.02"), (day(2), "EURUSD", None), (day(2), "USDJPY", "0.01"),
        (day(2), "GBPUSD", "0.3")])
    row = portfolio.diversified_var(fact, returns).collect()[0]
    # Profits: 200 * 0.01 - 200 * 0.01 = 0; 200 * -0.02 = -4; -200 * 0.01 = -2.
    # The 5th percentile of (-4, -2, 0) lies at position 0.1.
    assert row.diversified_var_95_usd == pytest.approx(3.8)
    assert (row.summed_var_95_usd, row.scenarios) == (12.0, 3)


def _closes(spark, rows):
    """rows: (bar day, close, landing day)"""
    at = dt.datetime(2025, 1, 1, 3)
    return spark.createDataFrame(
        [(day(d), "USDJPY", Decimal(c), f"f{landed}", at + dt.timedelta(landed))
         for d, c, landed in rows],
        "date date, currency_pair string, close decimal(18,6), source_file string, "
        "ingestion_time timestamp")


def test_published_figure_knows_only_what_had_landed(spark):
    closes = _closes(spark, [(0, 100, 1), (1, 110, 2), (1, 120, 9), (2, "111.1", 3), (3, 130, 8)])
    positions = positions_df(spark, [
        (day(d), "USDJPY", "spot", "LONG", size, dt.datetime(2025, 1, 1, 5) + dt.timedelta(landed))
        for d, size, landed in [(1, 10.0, 1), (2, 10.0, 2), (2, 50.0, 7), (3, 10.0, 3)]])
    published = {r.date: r.var_95_usd for r in as_published.var_as_published(
        closes, positions, "2025-01-01").collect()}
    # Day 3 had no bar when it was published. Day 2 still saw a close of 110 for day 1:
    # returns of 0.1 and 0.01 with the 5th percentile at 0.0145.
    assert published == {day(1): pytest.approx(1.0), day(2): pytest.approx(0.145)}


def test_published_figures_equal_the_fact_over_early_rows(spark, sf001):
    rates, rows = tables.rate_responses(spark, sf001), tables.position_rows(spark, sf001)
    published = {(r.date, r.currency_pair): r.var_95_usd for r in as_published.var_as_published(
        risk_jobs.bar_ops.stage_closes(rates), rows).collect()}
    for date in (dt.date(2025, 1, 1), dt.date(2025, 4, 7), dt.date(2025, 11, 20)):
        landed = F.col("ingestion_time") < F.lit(str(date + dt.timedelta(2))).cast("timestamp")
        bars, positions, _ = risk_jobs.fact_inputs(rates.where(landed), rows.where(landed))
        returns = series.kept_returns(series.return_candidates(bars))
        fact = risk.var_fact(positions, returns, start=date).where(F.col("date") == F.lit(date))
        expected = {(r.date, r.currency_pair): r.var_95_usd for r in fact.collect()}
        assert {k: v for k, v in published.items() if k[0] == date} == pytest.approx(expected)


def test_restated_rows(spark):
    def version(rows):
        return fact_df(spark, [{"date": day(0), "currency_pair": p, "var_95_usd": v}
                               for p, v in rows])
    compared = as_published.restatements(
        version([("same", 1.0), ("moved", 1.0), ("gone", None), ("null", None), ("lost", 2.0)]),
        version([("same", 1.0 + 1e-12), ("moved", 1.1), ("null", None), ("new", 0.0),
                 ("lost", None)]))
    assert {r.currency_pair: r.restated for r in compared.collect()} == {
        "same": False, "moved": True, "gone": True, "null": False, "new": True, "lost": True}


def test_holes_in_the_rate_history(spark):
    # 2025-01-01 was a Wednesday. EURUSD has bars on weekdays only.
    held = [(day(d), "EURUSD", 1) for d in (0, 1, 5, 6, 7, 13)] + [(day(13), "OTHER", None)]
    instruments = spark.createDataFrame(
        [("EURUSD", 1.0, day(0)), ("NEWUSD", 1.0, day(9)), ("LATEUSD", 1.0, day(20))],
        schemas.INSTRUMENTS)
    ranges = audits.backfill_ranges(instruments, bars_df(spark, held))
    # EURUSD was never seen on a Friday, Saturday or Sunday.
    assert {tuple(r) for r in ranges.collect()} == {
        ("EURUSD", day(8), day(12), 2),
        ("NEWUSD", day(9), day(13), 4)}
    assert audits.backfill_ranges(instruments, bars_df(spark, held).limit(0)).count() == 0


def test_positions_are_repaired_before_they_are_judged(spark):
    t = dt.datetime(2025, 1, 2)
    rows = [(day(0), " eur/usd", "a", "long ", 5.0, "f1", t, None),
            (day(0), "EURUSD", "b", "LONG", -5.0, "f2", t + dt.timedelta(1), None),
            (day(1), "EURUSD /", None, " Flat", None, "f3", t, '{"position_size":"1,250.50"}'),
            (day(2), "EURUSD", "c", "LONG", None, "f4", t, '{"position_size":"1e5"}'),
            (None, "GBPJPY", "d", "BUY", float("nan"), "f5", t, None)]
    positions = spark.createDataFrame(rows, schemas.RAW_POSITIONS)
    instruments = spark.createDataFrame([("EURUSD", 1.0, day(0))], schemas.INSTRUMENTS)
    clean = cleaning.clean_positions(positions, instruments).orderBy("date").collect()
    assert [tuple(r) for r in clean] == [
        (day(0), "EURUSD", "a", "LONG", 5.0, "f1", t),
        (day(1), "EURUSD", None, "FLAT", 1250.5, "f3", t)]
    kept_back = cleaning.quarantined_positions(positions, instruments)
    assert kept_back.columns == positions.columns + ["reason"]
    assert {r.source_file: r.reason for r in kept_back.collect()} == {
        "f2": "size_missing_or_negative", "f4": "size_missing_or_negative",
        "f5": "date_missing, pair_not_listed, direction_unknown, size_missing_or_negative"}


def test_latest_date_report_reads_one_month(spark, tmp_path):
    bars = bars_df(spark, [(day(d), "USDJPY", 100 + d % 3) for d in range(70)])
    t = dt.datetime(2025, 1, 2)

    def publish(days):
        positions = positions_df(spark, [(day(d), "USDJPY", "a", "LONG", 1.0, t) for d in days])
        return risk_jobs.publish_returns_and_fact(bars, positions, str(tmp_path), by_month=True)

    publish(range(70))
    fact = publish(range(40))   # the fact is replaced as a whole: March is gone
    assert fact.select(schemas.MONTH).distinct().count() == 2
    latest = reports.latest_snapshot(fact)
    assert [r.date for r in latest.collect()] == [day(39)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        latest.explain("formatted")
    scan = [part for part in out.getvalue().split("\n\n") if "Scan parquet" in part
            and "var_95_usd" in part]
    assert scan and f"PartitionFilters: [isnotnull({schemas.MONTH}" in scan[0]


def _position(n, pair, direction, size, p=0.1, rate=1, desk="spot"):
    return {"date": day(n), "currency_pair": pair, "desk": desk, "direction": direction,
            "position_size": size, "p05": -p, "p95": p, "current_rate": Decimal(rate),
            "var_95_usd": 1.0}


def test_a_hedge_saves_var(spark):
    fact = fact_df(spark, [_position(0, "USDJPY", "LONG", 100.0), _position(0, "USDCHF", "SHORT", 60.0),
                           _position(0, "USDSEK", "FLAT", 5.0), _position(1, "USDJPY", "LONG", 10.0)])
    returns = returns_df(spark, [(day(n), p, "-0.1") for n in (0, 1) for p in ("USDJPY", "USDCHF", "USDSEK")])
    found = {(r.date, r.currency_pair): (round(r.var_without_pair_usd, 9), round(r.incremental_var_usd, 9))
             for r in portfolio.incremental_var(fact, returns).collect()}
    # One scenario: -10 for the first pair and +6 for the hedge.
    assert found == {(day(0), "USDJPY"): (6.0, -2.0), (day(0), "USDCHF"): (10.0, -6.0),
                     (day(0), "USDSEK"): (4.0, 0.0), (day(1), "USDJPY"): (0.0, 1.0)}


def test_exposure_nets_currencies_across_pairs(spark):
    fact = fact_df(spark, [
        _position(0, "EURUSD", "LONG", 100.0, rate=2), _position(0, "EURGBP", "SHORT", 30.0, rate="0.5"),
        _position(0, "USDJPY", "LONG", 10.0, rate=150), _position(0, "EURUSD", "FLAT", 9.0),
        _position(0, "EURXYZ", "LONG", 1.0, rate=3), _position(0, "EUR/USD", "LONG", 9.0)])
    bars = bars_df(spark, [(day(0), "EURUSD", 2), (day(0), "USDJPY", 150), (day(0), "GBPUSD", 0),
                           (day(0), "USDGBP", "0.25"), (day(1), "XYZUSD", 1)])
    found = {r.currency: (r.net_exposure, r.net_exposure_usd)
             for r in portfolio.currency_exposure(fact, bars).collect()}
    assert found == {"EUR": (71.0, 142.0), "USD": (-190.0, -190.0), "GBP": (15.0, 60.0),
                     "JPY": (-1500.0, -10.0), "XYZ": (-3.0, None)}


def test_change_of_var_is_split_by_its_causes(spark):
    fact = fact_df(spark, [
        _position(0, "USDJPY", "LONG", 100.0), _position(0, "USDCHF", "LONG", 50.0),
        _position(3, "USDJPY", "SHORT", 200.0, p=0.3), _position(3, "EURUSD", "LONG", 10.0, rate=2),
        _position(4, "USDJPY", "SHORT", None)])
    found = {(r.date, r.currency_pair): tuple(round(v, 9) for v in r[3:])
             for r in portfolio.var_change_drivers(fact).collect()}
    # change, coverage, position, market
    assert found == {
        (day(3), "USDJPY"): (50.0, 0.0, 10.0, 40.0), (day(3), "USDCHF"): (-5.0, -5.0, 0.0, 0.0),
        (day(3), "EURUSD"): (2.0, 2.0, 0.0, 0.0), (day(4), "EURUSD"): (-2.0, -2.0, 0.0, 0.0),
        (day(4), "USDJPY"): (-60.0, 0.0, -60.0, 0.0)}
