"""Behaviour under skew and without broadcast joins, on generated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tailrisk.operators.upsert import latest_by_key
from tailrisk.plans import risk_jobs


def test_hot_key_with_a_third_of_all_rows(spark):
    n = 300_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("2025-01-02"))
         .otherwise(F.date_format(F.date_add(F.lit("2024-01-01").cast("date"),
                                             (F.col("id") % 500).cast("int")), "yyyy-MM-dd"))
         .cast("date").alias("date"),
        F.when(F.col("id") % 3 == 0, F.lit("EURUSD")).otherwise(F.lit("GBPUSD"))
         .alias("currency_pair"),
        F.timestamp_seconds(F.col("id")).alias("ingestion_time"),
        F.concat(F.lit("file-"), (F.col("id") % 97).cast("string")).alias("source_file"),
        F.col("id").cast("double").alias("position_size")).repartition(16)
    latest = latest_by_key(rows, ["date", "currency_pair"])
    hot = latest.where(F.col("currency_pair") == "EURUSD").collect()
    assert len(hot) == 1
    assert hot[0].position_size == float(max(i for i in range(0, n, 3)))
    assert latest.count() == 1 + 500


def test_fact_is_the_same_without_broadcast_joins(spark, sf001):
    with_broadcast = sorted(tuple(r) for r in risk_jobs.var_fact(spark, sf001).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        fact = risk_jobs.var_fact(spark, sf001)
        assert sorted(tuple(r) for r in fact.collect()) == with_broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
