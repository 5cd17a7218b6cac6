"""Audits and history reports against rows worked out by hand, with nulls and texts
that nearly match."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import bars_df, day, fact_df, positions_df
from tailrisk import schemas
from tailrisk.operators import audits, ingest_audit, reports
from tailrisk.operators.bars import bar_dates, stage_rate_bars
from tailrisk.plans.ingest_jobs import fact_changes

T = dt.datetime(2025, 1, 10, 3)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def _position(n, pair, desk="spot", direction="LONG", size=1.0, at=T, source="f"):
    return (None if n is None else day(n), pair, desk, direction, size, at, source)


def _documents(spark, rows):
    """rows: (file, ticker, landing time, [(bar time in days of 2025, close)] or None)"""
    epoch = (day(0) - dt.date(1970, 1, 1)).days
    return spark.createDataFrame([
        (name, ticker, None if bars is None else [
            (c, None, None, None, None, None if n is None else int((epoch + n) * 86_400_000), None, None)
            for n, c in bars], at, None) for name, ticker, at, bars in rows], schemas.LANDED_RATES)


def test_positions_without_a_fact_row(spark):
    bars = bars_df(spark, [(day(0), "EURUSD", 1), (day(1), "EURUSD", 2), (day(2), "EURUSD", None)])
    positions = positions_df(spark, [
        _position(1, "EURUSD"), _position(2, "EURUSD"), _position(1, "eurusd"), _position(1, "EURUSD "),
        _position(3, "EURUSD"), _position(-9, "EURUSD")])
    found = audits.unmatched_positions(positions, bars)
    assert {(r.date, r.currency_pair, r.reason) for r in found.collect()} == {
        (day(2), "EURUSD", "no_return"), (day(1), "eurusd", "no_bar"), (day(1), "EURUSD ", "no_bar"),
        (day(3), "EURUSD", "no_bar")}


def test_desks_that_replace_each_other(spark):
    rows = positions_df(spark, [
        _position(0, "EURUSD", "a"), _position(0, "EURUSD", "b"), _position(0, "EURUSD", "b"),
        _position(0, "GBPUSD", "a"), _position(0, "GBPUSD", None), _position(0, "gbpusd", "b"),
        _position(None, "EURUSD", "c"), _position(0, None, "a"), _position(0, None, "b")])
    assert _rows(audits.desk_key_collisions(rows)) == {(day(0), "EURUSD", 2)}


def test_positions_the_formula_would_misvalue(spark):
    rows = positions_df(spark, [
        _position(0, "EURGBP"), _position(0, "EURUSD"), _position(0, "USDJPY"), _position(0, "eurusd"),
        _position(1, "EURUSD", direction="long"), _position(2, "EURUSD", direction=None),
        _position(3, "EURUSD", direction="FLAT", size=0.0), _position(4, "EURUSD", direction="FLAT", size=2.0),
        _position(5, "EURUSD", direction="FLAT", size=-2.0), _position(6, "EURUSD", size=None)])
    assert {r.currency_pair for r in audits.cross_pair_positions(rows).collect()} == {"EURGBP", "eurusd"}
    assert {r.date for r in audits.invalid_directions(rows).collect()} == {day(1), day(2)}
    assert {(r.date, r.issue) for r in audits.suspect_position_sizes(rows).collect()} == {
        (day(4), "flat_not_zero"), (day(5), "negative"), (day(6), "missing")}


def test_pairs_no_instrument_is_configured_for(spark):
    instruments = spark.createDataFrame([("EURUSD", 1.0, day(0)), ("NEWUSD", 1.0, day(5))], schemas.INSTRUMENTS)
    rows = positions_df(spark, [_position(0, p) for p in ("EURUSD", "EUR/USD", "EUR/USD", "eurusd", None)])
    assert _rows(audits.unlisted_position_pairs(rows, instruments)) == {("EUR/USD", 2), ("eurusd", 1)}
    assert _rows(audits.instruments_without_bars(instruments, bars_df(spark, [(day(0), "EURUSD", None)]))) == {
        ("NEWUSD", day(5))}


def test_repeated_and_restated_positions(spark):
    rows = positions_df(spark, [
        _position(0, "EURUSD", source="a"), _position(0, "EURUSD", source="a"),
        _position(0, "EURUSD", None, None, None, T + 20 * DAY, "b"), _position(1, "EURUSD", source="a"),
        _position(None, "EURUSD", source="a"), _position(None, "EURUSD", source="a")])
    copies = audits.duplicate_position_rows(rows)
    assert {(r.date, r.source_file, r.copies) for r in copies.collect()} == {(day(0), "a", 2), (None, "a", 2)}
    assert _rows(audits.position_restatements(rows)) == {(day(0), "EURUSD", 2, T, T + 20 * DAY, 29)}


def test_rate_history(spark):
    documents = _documents(spark, [
        ("a", "C:EURUSD", T, [(0, 1.0), (4, 1.0), (None, 9.0)]),
        ("b", "C:EURUSD", T + HOUR, [(0, None), (4, 1.0), (4.5, 3.0)]),
        ("c", "C:EURUSD", T + DAY, [(0, 2.0)]),
        ("d", "C:USDJPY", T, [(2, None)]), ("e", "GBPUSD", T, [(9, 1.0)]), ("f", None, T, None)])
    staged = stage_rate_bars(documents)
    restated = {(r.date, r.versions, r.first_close, r.first_ingestion_time, r.latest_ingestion_time)
                for r in audits.rate_restatements(staged).collect()}
    assert restated == {(day(0), 3, Decimal(1), T, T + DAY), (day(4), 3, Decimal(1), T, T + HOUR)}
    noon = int(((day(4) - dt.date(1970, 1, 1)).days + 0.5) * 86_400_000)
    assert _rows(audits.offgrid_bar_times(documents)) == {("b", "EURUSD", noon, day(4))}
    dates = bar_dates(documents)
    assert _rows(audits.high_water_mark(dates)) == {(day(4),)}
    assert _rows(audits.high_water_mark(dates.limit(0))) == {(None,)}
    assert _rows(audits.stale_pairs(dates)) == {("USDJPY", day(2), 2)}


def test_coverage_of_current_bars(spark):
    # 2025-01-05 and 2025-01-12 were Sundays.
    bars = bars_df(spark, [(day(0), "EURUSD", 1), (day(4), "EURUSD", None), (day(11), "EURUSD", 1), (day(2), "X", 1)])
    assert _rows(audits.pair_bar_coverage(bars)) == {
        ("EURUSD", day(0), day(11), 3, 2, 1, 7), ("X", day(2), day(2), 1, 0, 0, None)}


def test_files_taken_in(spark):
    documents = _documents(spark, [("a", "C:EURUSD", T, [(0, 1.0), (4, None)]), ("b", None, T, None),
                                   ("c", "C:X", T, [])])
    positions = positions_df(spark, [_position(2, "X", source="p"), _position(None, None, source="p")])
    assert _rows(ingest_audit.ingest_file_summary(documents, positions)) == {
        ("rate_responses", "a", T, 1, 2, day(0), day(4)), ("rate_responses", "b", T, 1, 0, None, None),
        ("rate_responses", "c", T, 1, 0, None, None), ("position_rows", "p", T, 2, 2, day(2), day(2))}


def test_var_histories(spark):
    fact = fact_df(spark, [
        {"date": day(n), "currency_pair": p, "desk": d, "var_95_base_currency": v, "var_95_usd": u}
        for n, p, d, v, u in [(0, "A", "x", 1.0, 5.0), (0, "B", None, 2.0, 7.0), (0, "C", "x", None, None),
                              (1, "A", "x", 4.0, 6.0), (1, "A", "y", 3.0, 6.0)]])
    assert _rows(reports.var_by_pair_desk_history(fact)) == {
        (day(0), "B", None, 2.0, 7.0, 1), (day(0), "A", "x", 1.0, 5.0, 2), (day(0), "C", "x", None, None, 3),
        (day(1), "A", "x", 4.0, 6.0, 1), (day(1), "A", "y", 3.0, 6.0, 2)}
    assert _rows(reports.desk_var_history(fact)) == {
        (day(0), "x", 1.0, 5.0, 2), (day(0), None, 2.0, 7.0, 1), (day(1), "x", 4.0, 6.0, 1),
        (day(1), "y", 3.0, 6.0, 1)}


def test_var_trend_counts_rows_not_days(spark):
    old = [{"date": day(n), "currency_pair": "OLD", "desk": "x", "var_95_usd": 1.0} for n in range(40)]
    rare = [{"date": day(0), "currency_pair": "RARE", "desk": "x", "var_95_usd": 5.0},
            {"date": day(39), "currency_pair": "RARE", "desk": "x", "var_95_usd": None}]
    trend = dict(_rows(reports.var_trend(reports.daily_var(fact_df(spark, old + rare)))))
    # The 30 newest rows of the first series start at day 10; the second has only two.
    assert trend == {day(0): 5.0, **{day(n): 1.0 for n in range(10, 40)}}


def test_changes_between_two_facts(spark):
    def version(rows):
        return fact_df(spark, [{"date": day(0), "currency_pair": p, "desk": d, "var_95_usd": v}
                               for p, d, v in rows])
    changes = fact_changes(version([("same", "x", 1.0), ("null", None, None), ("moved", "x", 1.0), ("desk", "x", 1.0),
                                    ("gone", "x", None)]),
                           version([("same", "x", 1.0 + 1e-13), ("null", None, None), ("moved", "x", None),
                                    ("desk", None, 1.0), ("new", "x", 3.0)]))
    assert {tuple(r)[1:] for r in changes.collect()} == {
        ("moved", "changed", 1.0, None), ("desk", "changed", 1.0, 1.0), ("gone", "removed", None, None),
        ("new", "added", None, 3.0)}
