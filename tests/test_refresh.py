"""Incremental refresh over made-up landed files, run after run, against a
single batch computation over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.operators.quality import ExpectationFailed
from tailrisk.plans import risk_jobs
from tailrisk.plans.risk_jobs import publish_fact_from
from tailrisk.sources.sinks import published_table
from tailrisk.streaming import refresh as chain
from tailrisk.streaming.ingest import ingest_positions

START = "2025-01-05"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
D0 = dt.date(2025, 1, 1)


def _ms(d: dt.date) -> int:
    return int((dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - EPOCH)
               .total_seconds() * 1000)


def _close(pair: str, i: int, bump: float = 0.0) -> float:
    base = 1.10 if pair == "EURUSD" else 150.0
    return round(base * (1 + 0.004 * ((i * 7) % 5 - 2) + bump), 6)


def _rate_file(folder, pair, days, mtime, bump=0.0, tag=""):
    results = [{"t": _ms(D0 + dt.timedelta(days=i)), "o": _close(pair, i, bump),
                "c": _close(pair, i, bump), "h": _close(pair, i, bump),
                "l": _close(pair, i, bump), "n": 5, "v": 10.0, "vw": _close(pair, i, bump)}
               for i in days]
    path = os.path.join(folder, f"{pair}_{days[0]}_{days[-1]}{tag}.json")
    with open(path, "w") as fh:
        json.dump({"ticker": f"C:{pair}", "results": results, "status": "OK"}, fh)
    os.utime(path, (mtime, mtime))


def _position_file(folder, name, rows, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        for d, pair, desk, direction, size in rows:
            fh.write(json.dumps({"date": str(d), "currency_pair": pair, "desk": desk,
                                 "direction": direction, "position_size": size,
                                 "generated_at": "2025-01-01 05:00:00.000000"}) + "\n")
    os.utime(path, (mtime, mtime))


def _positions(days, size=1_000_000.0, desk="spot"):
    return [(D0 + dt.timedelta(days=i), pair, desk, "LONG" if i % 3 else "SHORT", size)
            for i in days for pair in ("EURUSD", "USDJPY")]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.FACT_COLUMNS).collect())


@pytest.fixture()
def landing(tmp_path):
    rates, positions = tmp_path / "rates", tmp_path / "positions"
    rates.mkdir()
    positions.mkdir()
    return str(rates), str(positions), str(tmp_path / "warehouse")


def test_runs_with_late_corrections_equal_one_batch(spark, landing, tmp_path):
    rates, positions, warehouse = landing
    t1 = 1_736_000_000
    for pair in ("EURUSD", "USDJPY"):
        _rate_file(rates, pair, list(range(0, 12)), t1)
    _position_file(positions, "run1_positions.json", _positions(range(0, 12)), t1)
    chain.refresh(spark, rates, positions, warehouse, start=START)
    first = _rows(chain.published_fact(spark, warehouse))
    assert first

    t2 = t1 + 86_400
    for pair in ("EURUSD", "USDJPY"):
        # Overlapping range: days 10-11 delivered again, revised.
        _rate_file(rates, pair, list(range(10, 20)), t2, bump=0.001)
    # A late correction of an old bar, and a restated old position.
    _rate_file(rates, "EURUSD", [6], t2 + 60, bump=0.002, tag="_rev")
    _position_file(positions, "run2_positions.json", _positions(range(12, 20)), t2)
    _position_file(positions, "late_positions.json", _positions([7], size=5.0, desk="late"),
                   t2 + 120)
    # An older version of day 8 arriving now loses to the stored one.
    _position_file(positions, "stale_positions.json", _positions([8], size=1.0, desk="old"),
                   t1 - 3600)
    chain.refresh(spark, rates, positions, warehouse, start=START)
    fact = chain.published_fact(spark, warehouse)

    wh = chain.Warehouse(warehouse)
    raw_rates = spark.read.parquet(wh.raw_rates)
    raw_positions = spark.read.parquet(wh.raw_positions).drop(chain.MONTH)
    batch = publish_fact_from(spark, raw_rates, raw_positions, str(tmp_path / "batch"),
                              start=START)
    fact_rows = _rows(fact)
    assert fact_rows == _rows(batch)
    day7 = fact.where((F.col("date") == D0 + dt.timedelta(days=7))).collect()
    assert {r.desk for r in day7} == {"late"}
    day8 = fact.where((F.col("date") == D0 + dt.timedelta(days=8))).collect()
    assert {r.desk for r in day8} == {"spot"}
    raw_count = raw_rates.count()

    # A repeated run with nothing new changes nothing.
    chain.refresh(spark, rates, positions, warehouse, start=START)
    assert _rows(chain.published_fact(spark, warehouse)) == fact_rows
    assert spark.read.parquet(wh.raw_rates).count() == raw_count

    # An implausible close fails the run and leaves the published tables intact.
    before_returns = published_table(spark, warehouse, "returns").count()
    _rate_file(rates, "EURUSD", [20], t2 + 86_400, bump=0.5)
    with pytest.raises(ExpectationFailed):
        chain.refresh(spark, rates, positions, warehouse, start=START)
    assert _rows(chain.published_fact(spark, warehouse)) == fact_rows
    assert published_table(spark, warehouse, "returns").count() == before_returns


def test_replayed_batch_reuses_its_merge(spark, tmp_path):
    """A batch replayed after its partitions were lost part way through the
    overwrite restores them from the batch's finished merge."""
    import shutil

    from helpers import positions_df

    t = dt.datetime(2025, 1, 2, 5, 0)
    rows = positions_df(spark, [(dt.date(2025, 1, 2), "EURUSD", "spot", "LONG", 1.0, t),
                                (dt.date(2025, 2, 2), "EURUSD", "spot", "LONG", 2.0, t)])
    batch = rows.withColumn(chain.MONTH, F.date_format("date", "yyyy-MM"))
    table, staging = str(tmp_path / "current"), str(tmp_path / "staging")
    chain.merge_batch(batch, table, staging, "0", chain.KEY)
    newer = positions_df(spark, [(dt.date(2025, 1, 2), "EURUSD", "spot", "SHORT", 3.0,
                                  t + dt.timedelta(hours=1))])
    newer = newer.withColumn(chain.MONTH, F.date_format("date", "yyyy-MM"))
    chain.merge_batch(newer, table, staging, "1", chain.KEY)
    expected = sorted((r.date, r.position_size) for r in spark.read.parquet(table).collect())
    assert expected == [(dt.date(2025, 1, 2), 3.0), (dt.date(2025, 2, 2), 2.0)]
    # Simulate a stop during the overwrite of batch 1: its partition is gone.
    shutil.rmtree(tmp_path / "current" / f"{chain.MONTH}=2025-01")
    chain.merge_batch(newer, table, staging, "1", chain.KEY)
    again = sorted((r.date, r.position_size) for r in spark.read.parquet(table).collect())
    assert again == expected


def test_desk_keyed_refresh_equals_batch(spark, landing, tmp_path):
    rates, positions, warehouse = landing
    t1 = 1_736_000_000
    for pair in ("EURUSD", "USDJPY"):
        _rate_file(rates, pair, list(range(0, 15)), t1)
    _position_file(positions, "spot.json", _positions(range(0, 15)), t1)
    _position_file(positions, "options.json", _positions(range(3, 15), size=7.0, desk="options"),
                   t1 + 60)
    chain.refresh(spark, rates, positions, warehouse, start=START, desk_keyed=True,
                  max_files_per_trigger=1)
    fact = chain.published_fact(spark, warehouse)
    wh = chain.Warehouse(warehouse)
    batch = publish_fact_from(spark, spark.read.parquet(wh.raw_rates),
                              spark.read.parquet(wh.raw_positions).drop(chain.MONTH),
                              str(tmp_path / "batch"), start=START, desk_keyed=True)
    rows = _rows(fact)
    assert rows == _rows(batch)
    assert {r[2] for r in rows} == {"spot", "options"}


def test_two_bars_for_one_date_equal_the_batch(spark, landing, tmp_path):
    """One made-up document holds two closes for a day; the greater one counts,
    however the rows arrive."""
    rates, positions, warehouse = landing
    t1 = 1_736_000_000
    for first, last, opened in ((0, 8, 9.0), (8, 14, 0.5)):
        bars = [{"t": _ms(D0 + dt.timedelta(days=i)), "c": _close("EURUSD", i)} for i in range(first, last)]
        repeated = {**bars[3], "o": opened, "c": bars[3]["c"] + 0.01}
        # The first columns of the two bars order them the other way round.
        bars[3]["o"], bars[3]["h"] = 10.0, 10.0
        path = os.path.join(rates, f"EURUSD_{first}.json")
        with open(path, "w") as fh:
            json.dump({"ticker": "C:EURUSD", "results": [repeated, *bars]}, fh)
        os.utime(path, (t1 + first, t1 + first))
        _position_file(positions, f"{first}.json", _positions(range(first, last)), t1 + first)
        chain.refresh(spark, rates, positions, warehouse, start=START)
        wh = chain.Warehouse(warehouse)
        batch = publish_fact_from(spark, spark.read.parquet(wh.raw_rates),
                                  spark.read.parquet(wh.raw_positions),
                                  str(tmp_path / f"batch{first}"), start=START)
        rows = _rows(chain.published_fact(spark, warehouse))
        assert rows and rows == _rows(batch)


def test_failed_fact_write_leaves_both_earlier_tables(spark, tmp_path, monkeypatch):
    from helpers import positions_df

    t = dt.datetime(2025, 1, 20, 5, 0)
    warehouse = str(tmp_path / "warehouse")

    def publish(days):
        bars = spark.createDataFrame(
            [(D0 + dt.timedelta(days=i), "EURUSD", _close("EURUSD", i), t, "f") for i in range(days)],
            "date date, currency_pair string, close double, ingestion_time timestamp, source_file string")
        positions = positions_df(spark, [(D0 + dt.timedelta(days=i), "EURUSD", "spot", "LONG", 1.0, t)
                                         for i in range(days)])
        return risk_jobs.publish_returns_and_fact(bars, positions, warehouse, START)

    def tables():
        return [sorted(map(tuple, published_table(spark, warehouse, name).collect()), key=str)
                for name in ("returns", "fact")]

    publish(10)
    before = tables()
    assert all(before)
    write = risk_jobs.materialize

    def stops_at_fact(df, path, **options):
        if path.endswith("/fact"):
            write(df.limit(1), path, **options)
            raise OSError("made-up failure part way through the write")
        return write(df, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(risk_jobs, "materialize", stops_at_fact)
        with pytest.raises(OSError):
            publish(15)
    assert tables() == before
    publish(15)
    assert [len(rows) for rows in tables()] > [len(rows) for rows in before]


def test_file_limit_bounds_every_stage(spark, landing):
    rates, positions, warehouse = landing
    t1 = 1_736_000_000
    for part in range(3):
        days = list(range(part * 4, part * 4 + 4))
        _rate_file(rates, "EURUSD", days, t1 + part)
        _position_file(positions, f"{part}.json", _positions(days), t1 + part)
    chain.refresh(spark, rates, positions, warehouse, start=START, max_files_per_trigger=1)
    wh = chain.Warehouse(warehouse)
    for stage in ("stage_bars", "upsert_bars", "upsert_positions"):
        batches = [name for name in os.listdir(f"{wh.checkpoint(stage)}/commits") if name.isdigit()]
        assert len(batches) >= 3, stage
    for table in (wh.current_bars, wh.current_positions):
        assert len(spark.read.parquet(table).inputFiles()) == 1  # all rows are of one month


def test_rule_counts_cover_all_batches(spark, landing):
    """More batches than the session keeps progress reports of."""
    _, positions, warehouse = landing
    for i in range(6):
        _position_file(positions, f"{i}.json", [(D0, None if i % 2 else "EURUSD", "spot", "LONG", 1.0)],
                       1_736_000_000 + i)
    setting = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(setting, "2")
    try:
        counts = ingest_positions(spark, positions, f"{warehouse}/raw", f"{warehouse}/checkpoint",
                                  max_files_per_trigger=1)
    finally:
        spark.conf.unset(setting)
    assert counts["total_rows"] == 6 and counts["currency_pair_not_null"] == 3
