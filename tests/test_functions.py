"""Column expressions on small rows built here, checked against values
computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tailrisk.functions import (business_date, change_label, directional_var, epoch_ms_to_date,
                                ticker_to_pair, utc_date)
from tailrisk.operators.risk import var_fact

# Sample R: returns -0.02, -0.01, 0, 0.01, 0.03; p05 -0.018, p95 0.026.
P05, P95 = -0.018, 0.026


def _var(spark, pair, rate, size, direction, p05=P05, p95=P95):
    df = spark.createDataFrame(
        [(pair, rate, size, direction, p05, p95)],
        "currency_pair string, rate double, position_size double, direction string, "
        "p05 double, p95 double")
    base = directional_var("position_size", "direction", "p05", "p95")
    factor = F.when(F.col("currency_pair").startswith("USD"), F.lit(1.0)).otherwise(F.col("rate"))
    usd = F.when(F.col("direction").isin("LONG", "SHORT"), base * factor).otherwise(F.lit(0.0))
    return df.select(base.alias("base"), usd.alias("usd")).first()


def test_long_uses_lower_tail_in_usd(spark):
    row = _var(spark, "EURUSD", 1.10, 1_000_000.0, "LONG")
    assert row.base == pytest.approx(18_000)
    assert row.usd == pytest.approx(19_800)


def test_short_uses_upper_tail(spark):
    row = _var(spark, "EURUSD", 1.10, 1_000_000.0, "SHORT")
    assert row.base == pytest.approx(26_000)
    assert row.usd == pytest.approx(28_600)


def test_usd_base_pair_is_not_converted(spark):
    row = _var(spark, "USDJPY", 150.0, 1_000_000.0, "LONG")
    assert row.base == pytest.approx(18_000) and row.usd == pytest.approx(18_000)


@pytest.mark.parametrize("direction", ["FLAT", "long", " LONG", None])
def test_other_directions_carry_no_var(spark, direction):
    assert _var(spark, "EURUSD", 1.10, 1_000_000.0, direction).base == 0


def test_var_is_positive_for_a_gain_tail(spark):
    assert _var(spark, "USDJPY", 1.0, 100.0, "LONG", p05=0.01).base == pytest.approx(1)


def test_worked_example_total(spark):
    # 10M long EURUSD, 5th percentile -2.1%, close 1.095.
    assert _var(spark, "EURUSD", 1.095, 10_000_000.0, "LONG", p05=-0.021).usd == \
        pytest.approx(229_950)


def test_ticker_to_pair(spark):
    df = spark.createDataFrame([("C:EURUSD",), ("EURUSD",), (None,), ("C:EUR:X",)], "t string")
    got = [r[0] for r in df.select(ticker_to_pair("t")).collect()]
    assert got == ["EURUSD", None, None, "EUR"]


def test_bar_date_and_business_date_ignore_session_zone(spark):
    df = spark.createDataFrame([(1735776000000, dt.datetime(2025, 1, 1, 23, 30,
                                                            tzinfo=dt.timezone.utc))],
                               "t long, ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(epoch_ms_to_date("t").alias("d"), business_date("ts").alias("b"),
                            utc_date("ts").alias("u")).first()
            assert row.d == dt.date(2025, 1, 2)
            assert row.b == dt.date(2025, 1, 2)
            assert row.u == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_change_label(spark):
    df = spark.createDataFrame([(None,), (0.1,), (-0.1,), (0.0,), (0.12345,), (-0.00004,)],
                               "d double")
    got = [r[0] for r in df.select(change_label("d")).collect()]
    assert got[:4] == [None, "↑ +10.0%", "↓ -10.0%", "→ 0.0%"]
    assert got[4] == "↑ +12.3%"
    assert got[5] in ("↓ 0.0%", "↓ -0.0%")


def test_var_fact_is_importable():
    assert callable(var_fact)
