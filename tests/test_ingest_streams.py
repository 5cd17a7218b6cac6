"""Incremental ingest of landed JSON files: lineage, drift, warn counts and
restarts. The landed files are made up for the tests."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from tailrisk.operators.ingest_audit import rescued_fields
from tailrisk.streaming.ingest import ingest_positions, ingest_rates


def _write(path, text, mtime=None):
    with open(path, "w") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _rate_doc(pair, t, close, **extra):
    doc = {"ticker": f"C:{pair}", "results": [{"t": t, "o": close, "c": close, "h": close,
                                               "l": close, "n": 10, "v": 100.5, "vw": close}]}
    doc.update(extra)
    return json.dumps(doc, indent=2)


def test_rate_documents_lineage_drift_and_rules(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _write(landing / "EURUSD_a.json", _rate_doc("EURUSD", 1735776000000, 1.1, status="OK"),
           1_700_000_000)
    _write(landing / "GBPUSD_a.json", json.dumps({"ticker": "C:GBPUSD", "results": None}))
    _write(landing / "USDJPY_a.json", json.dumps({"ticker": None, "results": []}))
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    counts = ingest_rates(spark, str(landing), table, ckpt)
    assert counts == {"valid_ticker": 1, "valid_results": 1, "total_rows": 3}
    rows = {r.source_file.rsplit("/", 1)[-1]: r for r in spark.read.parquet(table).collect()}
    eur = rows["EURUSD_a.json"]
    assert json.loads(eur.rescued_data) == {"status": "OK"}
    assert eur.results[0].c == 1.1 and eur.ticker == "C:EURUSD"
    assert eur.source_file.startswith("file:")
    assert int(eur.ingestion_time.timestamp()) == 1_700_000_000
    assert rows["GBPUSD_a.json"].results is None
    assert rows["USDJPY_a.json"].results == [] and rows["USDJPY_a.json"].rescued_data is None


def test_drift_inside_a_bar_is_rescued(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    doc = {"ticker": "C:EURUSD", "results": [
        {"t": 1735776000000, "c": "abc", "o": 1.0, "extra": 5},
        {"t": 1735862400000, "c": 1.1}]}
    _write(landing / "EURUSD_b.json", json.dumps(doc))
    _write(landing / "GBPUSD_b.json", json.dumps({"ticker": "C:GBPUSD", "results": "none"}))
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    ingest_rates(spark, str(landing), table, ckpt)
    rows = {r.ticker: r for r in spark.read.parquet(table).collect()}
    eur = rows["C:EURUSD"]
    assert eur.results[0].c is None and eur.results[0].o == 1.0
    assert json.loads(json.loads(eur.rescued_data)["results[0]"]) == {"c": "abc", "extra": "5"}
    assert "results[1]" not in json.loads(eur.rescued_data)
    gbp = rows["C:GBPUSD"]
    assert gbp.results is None and json.loads(gbp.rescued_data) == {"results": "none"}


def _positions_file(path, lines):
    _write(path, "\n".join(json.dumps(x) for x in lines) + "\n")


def _pos(date, pair, size, **extra):
    row = {"date": date, "currency_pair": pair, "position_size": size, "direction": "LONG",
           "desk": "spot", "generated_at": "2025-01-02 05:00:30.123456"}
    row.update(extra)
    return row


def test_position_runs_take_only_new_files_and_rescue_text_sizes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _positions_file(landing / "2025-01-02_spot_000_positions.json",
                    [_pos("2025-01-02", "EURUSD", 1000.0),
                     _pos("2025-01-02", "GBPUSD", "1,000.50", trader_note="checked"),
                     _pos("2025-01-02", None, 5.0)])
    first = ingest_positions(spark, str(landing), table, ckpt)
    assert first == {"currency_pair_not_null": 1, "valid_position": 1, "total_rows": 3}
    _positions_file(landing / "2025-01-03_spot_000_positions.json",
                    [_pos("2025-01-03", "EURUSD", 2000.0)])
    second = ingest_positions(spark, str(landing), table, ckpt)
    assert second["total_rows"] == 1
    # Nothing new: the run takes nothing.
    assert ingest_positions(spark, str(landing), table, ckpt).get("total_rows", 0) == 0
    raw = spark.read.parquet(table)
    assert raw.count() == 4
    gbp = raw.where(F.col("currency_pair") == "GBPUSD").first()
    assert gbp.position_size is None
    assert json.loads(gbp.rescued_data) == {"position_size": "1,000.50",
                                            "trader_note": "checked"}
    assert gbp.source_file == "2025-01-02_spot_000_positions.json"
    assert "generated_at" not in raw.columns


def test_rewritten_file_is_not_read_again(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    f = landing / "2025-01-02_spot_000_positions.json"
    _positions_file(f, [_pos("2025-01-02", "EURUSD", 1000.0)])
    ingest_positions(spark, str(landing), table, ckpt)
    time.sleep(1.1)
    _positions_file(f, [_pos("2025-01-02", "EURUSD", 9999.0)])
    ingest_positions(spark, str(landing), table, ckpt)
    assert [r.position_size for r in spark.read.parquet(table).collect()] == [1000.0]


def test_restart_after_uncommitted_batch_neither_loses_nor_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    for i in range(3):
        _positions_file(landing / f"2025-01-0{i + 2}_spot_000_positions.json",
                        [_pos(f"2025-01-0{i + 2}", "EURUSD", float(i))])
    ingest_positions(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    # A stop after the last batch's data was written but before its commit
    # was recorded: drop that commit marker, as a killed run would leave it.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: int(n) if
                     n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(os.path.join(ckpt, "commits", last))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    ingest_positions(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    sizes = sorted(r.position_size for r in spark.read.parquet(table).collect())
    assert sizes == [0.0, 1.0, 2.0]


def test_exported_positions_round_trip_through_json_ingest(spark, tmp_path):
    import datetime as dt

    from helpers import positions_df
    from tailrisk.operators.upsert import upsert_positions
    from tailrisk.plans.ingest_jobs import read_positions_json, write_positions_json

    t = dt.datetime(2025, 1, 2, 5, 0)
    current = upsert_positions(positions_df(spark, [
        (dt.date(2025, 1, 2), "EURUSD", "spot", "LONG", 1000.25, t),
        (dt.date(2025, 1, 2), "USDJPY", "fx options", "SHORT", 5.0, t),
        (dt.date(2025, 1, 3), "EUR/USD", None, "FLAT", 0.0, t),
        (dt.date(2025, 1, 4), "GBPUSD", "spot", None, None, t)]))
    out = str(tmp_path / "export")
    write_positions_json(current, out)
    # Rewriting one date replaces only that folder.
    write_positions_json(current, out, F.col("date") == dt.date(2025, 1, 3))
    back = read_positions_json(spark, out)
    cols = ["date", "currency_pair", "desk", "direction", "position_size", "source_file",
            "ingestion_time"]
    assert sorted(back.select(cols).collect()) == sorted(current.select(cols).collect())
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == \
        ["day=2025-01-02", "day=2025-01-03", "day=2025-01-04"]
    # The exported files are daily position files the JSON ingest reads again.
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    ingest_positions(spark, f"{out}/day=*/*.json", table, ckpt)
    again = upsert_positions(spark.read.parquet(table).drop("date_month"))
    keep = ["date", "currency_pair", "desk", "direction", "position_size"]
    assert sorted(again.select(keep).collect()) == sorted(current.select(keep).collect())


def test_unreadable_text_and_long_numbers_are_kept(spark, tmp_path):
    """Made-up truncated input, and a number with more digits than a double has."""
    rates, positions = tmp_path / "cut_rates", tmp_path / "cut_positions"
    rates.mkdir()
    positions.mkdir()
    document, line = '{"ticker": "C:EURUSD", "results": [{"t": 17', '{"date": "2025-01-02", "curr'
    number = "12345678901234567.123456789"
    (rates / "EURUSD.json").write_text(document)
    (positions / "p.json").write_text(f'{line}\n{{"date": "2025-01-02", "limit": {number}}}\n')
    ingest_rates(spark, str(rates), str(tmp_path / "r"), str(tmp_path / "rc"))
    ingest_positions(spark, str(positions), str(tmp_path / "p"), str(tmp_path / "pc"))
    raw_rates, raw_positions = spark.read.parquet(str(tmp_path / "r")), spark.read.parquet(str(tmp_path / "p"))
    assert [r.rescued_data for r in raw_rates.collect()] == [document]
    assert {r.rescued_data for r in raw_positions.collect()} == {line, f'{{"limit":"{number}"}}'}
    fields = rescued_fields(raw_rates, raw_positions.unionByName(
        raw_positions.limit(1).withColumn("rescued_data", F.lit(f'{{"limit": {number}}}'))))
    assert [(r.field, r.value) for r in fields.collect()] == [("limit", number)] * 2
