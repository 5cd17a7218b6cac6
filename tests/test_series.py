"""Returns, lookback samples, tail quantiles and volatility."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import bars_df, day, returns_df
from tailrisk.operators import quality, series
from tailrisk.plans import current_state
from tailrisk.plans.risk_jobs import publish_returns

R = [-0.02, -0.01, 0.0, 0.01, 0.03]


def _last(df):
    return df.orderBy(F.desc("date")).first()


def test_quantiles_of_worked_sample(spark):
    rets = returns_df(spark, [(day(i), "EURUSD", r) for i, r in enumerate(R)])
    row = _last(series.tail_quantiles(rets))
    assert row.p05 == pytest.approx(-0.018, abs=1e-15)
    assert row.p95 == pytest.approx(0.026, abs=1e-15)
    assert (row.sample_rows, row.sample_values) == (5, 5)
    vol = _last(series.rolling_volatility(rets)).volatility_30d
    assert vol == pytest.approx(0.0192353841, abs=1e-10)
    assert vol == pytest.approx(statistics.stdev(R), rel=1e-12)


def _calendar_returns(spark, weekdays, n_days=120):
    start = dt.date(2024, 9, 1)  # a Sunday
    rows = []
    for i in range(n_days):
        d = start + dt.timedelta(days=i)
        if d.weekday() in weekdays:
            rows.append((d, "EURUSD", 0.001 * ((i % 7) - 3)))
    return returns_df(spark, rows)


def test_sample_holds_30_rows_on_a_six_day_calendar(spark):
    sun_to_fri = {6, 0, 1, 2, 3, 4}
    assert _last(series.tail_quantiles(_calendar_returns(spark, sun_to_fri))).sample_rows == 30


def test_sample_holds_26_rows_on_a_five_day_calendar(spark):
    mon_to_fri = {0, 1, 2, 3, 4}
    assert _last(series.tail_quantiles(_calendar_returns(spark, mon_to_fri))).sample_rows == 26


def test_day_bound_includes_35_days_and_excludes_36(spark):
    d0 = dt.date(2025, 3, 1)
    rets = returns_df(spark, [(d0 - dt.timedelta(days=36), "EURUSD", 0.05),
                              (d0 - dt.timedelta(days=35), "EURUSD", 0.01),
                              (d0, "EURUSD", 0.02)])
    sample = series.lookback_sample(rets).where(F.col("date") == d0)
    got = sorted(r.prev_date for r in sample.collect())
    assert got == [d0 - dt.timedelta(days=35), d0]


def test_first_bar_has_no_quantiles_second_has_its_own_return(spark):
    bars = bars_df(spark, [(day(0), "EURUSD", 1.0), (day(1), "EURUSD", 1.01)])
    q = series.tail_quantiles(series.daily_returns(bars)).orderBy("date").collect()
    assert q[0].p05 is None and q[0].p95 is None and q[0].sample_rows == 1
    assert q[1].p05 == pytest.approx(0.01) and q[1].p95 == pytest.approx(0.01)


def test_null_close_is_dropped_and_next_return_is_null(spark):
    bars = bars_df(spark, [(day(0), "EURUSD", 1.00), (day(1), "EURUSD", None),
                           (day(2), "EURUSD", 1.02)])
    cand = series.return_candidates(bars)
    kept = series.daily_returns(bars).orderBy("date").collect()
    assert [r.date for r in kept] == [day(0), day(2)]
    assert all(r.daily_return is None for r in kept)
    dropped = series.dropped_returns(cand).collect()
    assert [(r.date, r.prev_close_rate is not None) for r in dropped] == [(day(1), True)]


def test_zero_previous_close_gives_null_return_dropped(spark):
    bars = bars_df(spark, [(day(0), "EURUSD", 0), (day(1), "EURUSD", 1.0)])
    dropped = series.dropped_returns(series.return_candidates(bars)).collect()
    assert [r.date for r in dropped] == [day(1)]


def test_fail_rule_bound_is_exclusive(spark, tmp_path):
    ok = bars_df(spark, [(day(0), "EURUSD", 1.0), (day(1), "EURUSD", 1.149999)])
    bad = bars_df(spark, [(day(0), "EURUSD", 1.0), (day(1), "EURUSD", 1.15)])
    path = str(tmp_path / "returns")
    published = publish_returns(ok, path)
    assert published.count() == 2
    assert series.return_fail_rows(series.return_candidates(bad)).count() == 1
    with pytest.raises(quality.ExpectationFailed):
        publish_returns(bad, path)
    # The failed update left the published table as it was.
    again = spark.read.parquet(path).orderBy("date").collect()
    assert float(again[1].daily_return) == pytest.approx(0.149999)


def test_returns_carry_declared_types_and_comments(spark):
    bars = bars_df(spark, [(day(0), "EURUSD", 1.0), (day(1), "EURUSD", 1.1)])
    out = series.daily_returns(bars)
    fields = {f.name: f for f in out.schema.fields}
    assert fields["daily_return"].dataType.simpleString() == "decimal(18,16)"
    assert fields["close_rate"].dataType.simpleString() == "decimal(18,6)"
    assert "comment" in fields["daily_return"].metadata
    assert out.where(F.col("processed_time").isNull()).count() == 0


@pytest.fixture(scope="module")
def real_returns(spark, sf001):
    return series.daily_returns(current_state.upsert_rate_bars(spark, sf001)).cache()


def test_window_and_join_forms_agree(spark, real_returns):
    window = series.tail_quantiles(real_returns).alias("w")
    joined = series.tail_quantiles_by_join(real_returns).alias("j")
    both = window.join(joined, ["date", "currency_pair"], "full_outer")
    assert both.where(F.col("w.sample_rows").isNull() | F.col("j.sample_rows").isNull()).count() == 0
    diff = both.select(
        F.max(F.abs(F.col("w.p05") - F.col("j.p05"))).alias("d05"),
        F.max(F.abs(F.col("w.p95") - F.col("j.p95"))).alias("d95"),
        F.sum((F.col("w.sample_rows") != F.col("j.sample_rows")).cast("int")).alias("rows"),
        F.sum((F.col("w.sample_values") != F.col("j.sample_values")).cast("int")).alias("vals"),
    ).first()
    assert diff.rows == 0 and diff.vals == 0
    assert (diff.d05 or 0) < 1e-15 and (diff.d95 or 0) < 1e-15


def test_sample_rows_agree_with_brute_force(spark, real_returns):
    window = series.lookback_sample(real_returns)
    joined = series.lookback_join(real_returns)
    assert window.count() == joined.count()
    assert window.exceptAll(joined).count() == 0


def test_lower_quantile_never_exceeds_upper(real_returns):
    q = series.tail_quantiles(real_returns)
    assert q.where(F.col("p05") > F.col("p95")).count() == 0


def test_rolling_volatility_matches_pandas(spark, real_returns):
    got = series.rolling_volatility(real_returns).toPandas().sort_values(
        ["currency_pair", "date"]).reset_index(drop=True)
    pdf = real_returns.select("date", "currency_pair", "daily_return").toPandas()
    pdf["r"] = pdf["daily_return"].astype(float)
    pdf = pdf.sort_values(["currency_pair", "date"]).reset_index(drop=True)
    expected = pdf.groupby("currency_pair")["r"].transform(
        lambda s: s.rolling(30, min_periods=1).std(ddof=1))
    # pandas gives NaN below two values, as Spark gives null.
    for g, e in zip(got["volatility_30d"], expected):
        if e != e:
            assert g != g or g is None
        else:
            assert g == pytest.approx(e, rel=1e-9, abs=1e-15)


def test_stage_closes_equals_the_full_staging(spark, sf001):
    from tailrisk.operators.bars import stage_closes, stage_rate_bars
    from tailrisk.sources import tables

    raw = tables.rate_responses(spark, sf001)
    cols = ["date", "currency_pair", "close", "source_file", "ingestion_time"]
    full = stage_rate_bars(raw).select(*cols)
    narrow = stage_closes(raw)
    assert narrow.count() == full.count()
    assert narrow.exceptAll(full).count() == 0


def test_returns_of_a_hundred_and_more_fail_instead_of_being_dropped(spark):
    closes = [1.00, 1.01, 150.00, 150.50]
    candidates = series.return_candidates(bars_df(spark, [(day(i), "EURUSD", c) for i, c in enumerate(closes)]))
    assert series.dropped_returns(candidates).count() == 0
    assert [float(r.close_rate) for r in series.return_fail_rows(candidates).collect()] == [150.0]
