"""Latest version per key."""

from __future__ import annotations

import datetime as dt

from helpers import positions_df
from tailrisk.operators.upsert import latest_by_key, upsert_positions

T0 = dt.datetime(2025, 1, 2, 5, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


D = dt.date(2025, 1, 2)


def test_desks_on_one_key_replace_each_other(spark):
    raw = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD", "options", "SHORT", 2.0, ts(5))])
    rows = upsert_positions(raw).collect()
    assert len(rows) == 1 and rows[0].desk == "options"


def test_desk_in_key_keeps_desks_apart(spark):
    raw = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD", "options", "SHORT", 2.0, ts(5)),
                               (D, "EURUSD", None, "SHORT", 3.0, ts(9))])
    rows = upsert_positions(raw, keys=("date", "currency_pair", "desk")).collect()
    assert sorted(r.desk for r in rows) == ["options", "spot"]


def test_older_version_arriving_later_loses(spark):
    newer_first = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 5.0, ts(10))])
    older_later = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(1))])
    rows = upsert_positions(newer_first.unionByName(older_later)).collect()
    assert rows[0].position_size == 5.0


def test_repeats_ties_and_input_order_change_nothing(spark):
    rows = [(D, "EURUSD", "spot", "LONG", 1.0, ts(1), "a.json"),
            (D, "EURUSD", "spot", "LONG", 2.0, ts(1), "b.json"),
            (D, "EURUSD", "spot", "LONG", 2.0, ts(1), "b.json")]
    a = upsert_positions(positions_df(spark, rows)).collect()
    b = upsert_positions(positions_df(spark, list(reversed(rows))).repartition(3)).collect()
    assert a == b and a[0].source_file == "b.json"


def test_null_keys_left_out_and_keys_compare_exactly(spark):
    raw = positions_df(spark, [(None, "EURUSD", "spot", "LONG", 1.0, ts(0)),
                               (D, None, "spot", "LONG", 1.0, ts(0)),
                               (D, "eurusd", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD ", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD", "spot", "LONG", 1.0, ts(0))])
    pairs = sorted(r.currency_pair for r in upsert_positions(raw).collect())
    assert pairs == ["EURUSD", "EURUSD ", "eurusd"]


def test_generic_latest_keeps_column_order(spark):
    raw = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(0))])
    assert latest_by_key(raw, ["date", "currency_pair"]).columns == raw.columns


def test_apply_changes_keeps_the_newer_version(spark):
    from tailrisk.operators.upsert import apply_changes

    current = upsert_positions(positions_df(spark, [
        (D, "EURUSD", "spot", "LONG", 1.0, ts(10)),
        (D, "GBPUSD", "spot", "LONG", 1.0, ts(10))]))
    changes = positions_df(spark, [(D, "EURUSD", "spot", "SHORT", 2.0, ts(20)),
                                   (D, "GBPUSD", "spot", "SHORT", 9.0, ts(5)),
                                   (D, "USDJPY", "spot", "LONG", 3.0, ts(1))])
    got = {r.currency_pair: r.position_size for r in
           apply_changes(current, changes.drop("generated_at")).collect()}
    assert got == {"EURUSD": 2.0, "GBPUSD": 1.0, "USDJPY": 3.0}


def test_latest_now_and_before_in_one_pass(spark):
    from pyspark.sql import functions as F

    from tailrisk.operators.upsert import latest_now_and_before, version_of

    raw = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD", "spot", "LONG", 2.0, ts(30)),
                               (D, "GBPUSD", "spot", "LONG", 3.0, ts(40))])
    cols = ["date", "currency_pair", "position_size", "ingestion_time", "source_file"]
    both = latest_now_and_before(raw.select(*cols), ["date", "currency_pair"],
                                 F.lit(ts(20)))
    now = {r.currency_pair: r.position_size for r in version_of(both, "now", cols).collect()}
    before = {r.currency_pair: r.position_size
              for r in version_of(both, "before", cols).collect()}
    assert now == {"EURUSD": 2.0, "GBPUSD": 3.0}
    assert before == {"EURUSD": 1.0}


def test_pair_and_desk_states_from_one_aggregation(spark):
    from tailrisk.operators.upsert import latest_by_pair_and_desk

    raw = positions_df(spark, [(D, "EURUSD", "spot", "LONG", 1.0, ts(0)),
                               (D, "EURUSD", "options", "SHORT", 2.0, ts(5)),
                               (D, "EURUSD", None, "LONG", 3.0, ts(9)),
                               (D, "EURUSD", "spot", "LONG", 4.0, ts(7))])
    cols = ["desk", "direction", "position_size"]
    by_pair, by_desk = latest_by_pair_and_desk(raw, cols)
    keep = ["date", "currency_pair", "desk", "direction", "position_size", "source_file",
            "ingestion_time"]
    direct_pair = upsert_positions(raw, columns=cols).select(*keep).collect()
    direct_desk = upsert_positions(raw, keys=("date", "currency_pair", "desk"),
                                   columns=cols).select(*keep).collect()
    assert by_pair.select(*keep).collect() == direct_pair
    assert sorted(by_desk.select(*keep).collect()) == sorted(direct_desk)
