"""Whole files as text: exact values, files and lines that can't be read, restarts.
All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tailrisk import schemas
from tailrisk.functions.json_text import parse_object
from tailrisk.operators import raw_files
from tailrisk.operators.ingest_audit import rescued_fields
from tailrisk.plans import file_jobs
from tailrisk.streaming.ingest import start_file_load

T0 = dt.datetime(2025, 1, 3, 3, 0)


def _files(spark, *contents):
    rows = [(f"file{i}", content, T0) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.LANDED_FILES)


@pytest.mark.parametrize("text", [
    None, "", " ", "[1]", "{", '{"a":1} {"a":1}', '{"a":1}x', '{"a":01}', '{"a":NaN}', '{"a":1,}',
    "{'a':1}", '{"a":"\n"}', '{"a":' + "[" * 100_000 + "]" * 100_000 + "}"])
def test_anything_but_one_object_is_unreadable(text):
    assert parse_object(text) is None


def test_one_bad_field_leaves_its_neighbours(spark):
    readable = """ {"ticker": 5, "Ticker": "C:X", "results": [
        {"c": 1.5, "h": "2", "l": 1e3, "n": 3.0, "t": 9223372036854775808, "v": -0, "C": 9},
        7, {"n": 12, "t": 86400000, "o": null}, null]}\n"""
    cut_off, no_list = '{"ticker":"C:EURUSD","results":[{"c"', '{"ticker":"C:EURUSD","results":{}}'
    rows = raw_files.rate_documents(_files(spark, readable, cut_off, no_list, "")).orderBy(
        "source_file").collect()
    first = rows[0]
    assert first.ticker is None and first.unreadable_text is None
    bar = dict.fromkeys(schemas.BAR.fieldNames())
    assert [b and b.asDict() for b in first.results] == [
        {**bar, "c": 1.5, "l": 1000.0, "v": 0.0}, None, {**bar, "n": 12, "t": 86400000}, None]
    assert (rows[1].ticker, rows[1].results, rows[1].unreadable_text) == (None, None, cut_off)
    assert (rows[2].ticker, rows[2].results, rows[2].unreadable_text) == ("C:EURUSD", None, None)
    assert rows[3].unreadable_text == ""


def test_position_lines_are_judged_one_by_one(spark):
    content = "\n".join([
        '{"date":"2025-01-02","currency_pair":"EURUSD","desk":"spot","direction":"LONG",'
        '"position_size":1.50,"generated_at":"x"}',
        " \t",
        '{"date":"2025-02-30","currency_pair":null,"position_size":"1,000",'
        '"limit":{"max":1.50,"who":"a\\"b"},"Desk":1e3}',
        '{"date":"2025-01-02"',
        '{"date":"2025-1-2"}', ""])
    rows = raw_files.position_lines(_files(spark, content, "")).orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [1, 3, 4, 5]
    good, drifted, cut_off, short_date = rows
    assert tuple(good)[3:] == (dt.date(2025, 1, 2), "EURUSD", "spot", "LONG", 1.5, None, None)
    assert tuple(drifted)[3:8] == (None,) * 5
    assert json.loads(drifted.rescued_data) == {
        "date": "2025-02-30", "position_size": "1,000", "limit": {"max": 1.5, "who": 'a"b'},
        "Desk": 1000.0}
    assert '"max":1.50' in drifted.rescued_data and ":1e3" in drifted.rescued_data
    assert (cut_off.unreadable_text, cut_off.rescued_data) == ('{"date":"2025-01-02"', None)
    assert json.loads(short_date.rescued_data) == {"date": "2025-1-2"}


def test_drift_inside_bars_keeps_the_delivered_text(spark):
    content = ('{"results":[{"t":5,"c":"1.1","x":1.50,"y":12345678901234567890123456,"z":1e3},5,'
               '{"t":"5","n":2.0,"VW":null,"ok":true,"list":[1, "a"],"s":"a\\u00e9\\"","c":null}]}')
    rows = raw_files.bar_drift(_files(spark, content, "no json")).collect()
    assert {(r.bar_index, r.bar_time, r.field, r.raw_text) for r in rows} == {
        (0, 5, "c", "1.1"), (0, 5, "x", "1.50"), (0, 5, "y", "12345678901234567890123456"),
        (0, 5, "z", "1e3"), (2, None, "t", "5"), (2, None, "n", "2.0"), (2, None, "VW", "null"),
        (2, None, "ok", "true"), (2, None, "list", '[1,"a"]'), (2, None, "s", 'aé"')}


def test_rescued_values_keep_their_digits(spark):
    rates = spark.createDataFrame(
        [("f", "C:X", None, T0, '{"a":1.50,"b":1e3,"c":"text","d":null}')], schemas.LANDED_RATES)
    positions = spark.createDataFrame([], schemas.LANDED_POSITIONS)
    assert {(r.field, r.value) for r in rescued_fields(rates, positions).collect()} == {
        ("a", "1.50"), ("b", "1e3"), ("c", "text"), ("d", None)}


def test_each_file_is_loaded_once_across_runs(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def run(*contents):
        if contents:
            _files(spark, *contents).coalesce(1).write.mode("append").parquet(landing)
        start_file_load(spark, landing, table, checkpoint,
                        raw_files.rate_documents).awaitTermination()
        return spark.read.schema(schemas.LOADED_RATES).parquet(table).count()

    assert run('{"ticker":"C:EURUSD"}', "cut off") == 2
    assert run() == 2
    assert run("{}") == 3


def test_schema_history_grows_file_by_file(spark, tmp_path):
    def rates(content, hours):
        return spark.createDataFrame([("f", content, T0 + dt.timedelta(hours=hours))], schemas.LANDED_FILES)

    lines = _files(spark, '{"a":1}\n\ncut off {\n{"a":"x"}')
    file_jobs.update_schema_history(
        spark, str(tmp_path), rates('{"r":[{"c":1.5},{"c":12},[null]],"a.b":{"B":true}}', 1), lines)
    history = file_jobs.update_schema_history(
        spark, str(tmp_path), rates('{"r":[{"c":1e2}]}', 2), lines.limit(0))
    t = {h: T0 + dt.timedelta(hours=h) for h in range(3)}
    assert {tuple(r) for r in history.collect()} == {
        ("rate_files", "r", "array", 2, t[1], t[2]), ("rate_files", "r[]", "object", 3, t[1], t[2]),
        ("rate_files", "r[].c", "number", 2, t[1], t[2]), ("rate_files", "r[].c", "integer", 1, t[1], t[1]),
        ("rate_files", "r[]", "array", 1, t[1], t[1]), ("rate_files", "r[][]", "null", 1, t[1], t[1]),
        ("rate_files", "a.b", "object", 1, t[1], t[1]), ("rate_files", "a.b.B", "boolean", 1, t[1], t[1]),
        ("position_files", "a", "integer", 1, t[0], t[0]), ("position_files", "a", "string", 1, t[0], t[0])}
