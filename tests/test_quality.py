"""Warn, drop and fail rules."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tailrisk.operators import quality


def _df(spark):
    return spark.createDataFrame([("C:EURUSD", [1]), (None, [1]), ("C:GBPUSD", None),
                                  ("C:USDJPY", [])], "ticker string, results array<int>")


def test_violation_counts_keep_rows_and_count_nulls_only(spark):
    rows = {r.rule: (r.violations, r.total_rows) for r in
            quality.violation_counts(_df(spark), quality.rate_ingest_rules(),
                                     "rate_responses").collect()}
    assert rows == {"valid_ticker": (1, 4), "valid_results": (1, 4)}


def test_warn_observes_counts(spark):
    obs = Observation("rules")
    out = quality.expect_warn(_df(spark), quality.rate_ingest_rules(), obs)
    assert out.count() == 4
    assert obs.get == {"valid_ticker": 1, "valid_results": 1, "total_rows": 4}


def test_drop_and_fail(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    rules = {"positive": F.col("x") > 0}
    assert quality.expect_drop(df, rules).count() == 2
    assert quality.violating_rows(df, rules).count() == 1
    with pytest.raises(quality.ExpectationFailed) as err:
        quality.expect_fail(df, rules)
    assert err.value.violations == 1
    quality.expect_fail(df.where(F.col("x").isNotNull()), rules)


def test_enforce_schema_casts_comments_and_not_null_rules(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.DecimalType(18, 6)),
                           T.StructField("b", T.StringType(), nullable=False)])
    df = spark.createDataFrame([(1.5, "x"), (2.0, None)], "a double, b string")
    out = quality.enforce_schema(df, schema, {"a": "an amount"})
    assert out.schema["a"].dataType == T.DecimalType(18, 6)
    assert out.schema["a"].metadata == {"comment": "an amount"}
    rules = quality.not_null_rules(schema)
    assert list(rules) == ["b_not_null"]
    with pytest.raises(quality.ExpectationFailed):
        quality.expect_fail(out, rules)


def test_schema_is_inferred_once_and_reused(spark, tmp_path):
    from tailrisk.sources.landing import infer_schema_once

    # Made-up landed lines for the test.
    (tmp_path / "a.json").write_text('{"x": 1, "y": "a"}\n')
    store = str(tmp_path / "schema")
    first = infer_schema_once(spark, str(tmp_path / "a.json"), store)
    (tmp_path / "b.json").write_text('{"x": "text", "z": 2}\n')
    again = infer_schema_once(spark, str(tmp_path / "b.json"), store)
    assert first == again and first.fieldNames() == ["x", "y"]
