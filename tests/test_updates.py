"""The log of daily updates against hand-computed rows and a replay day by day."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.functions.dates import utc_date
from tailrisk.operators import series, updates, upsert
from tailrisk.operators.bars import stage_closes

DAY_MS = 86_400_000


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def _documents(spark, rows):
    """rows: (landing day, pair, {bar day: close}); None in place of the bars for a
    file that can't be read."""
    epoch = (_day(0) - dt.date(1970, 1, 1)).days
    data = []
    for i, (landed, pair, bars) in enumerate(rows):
        at = dt.datetime(2025, 1, 1, 3) + dt.timedelta(days=landed, seconds=i)
        if bars is None:
            data.append((f"file{i}", at, None, None, "cut off"))
            continue
        results = [(c, None, None, None, None, (epoch + d) * DAY_MS, None, None)
                   for d, c in bars.items()]
        data.append((f"file{i}", at, f"C:{pair}", results, None))
    return spark.createDataFrame(data, schemas.LOADED_RATES)


def test_a_held_back_update_is_published_once_corrected(spark):
    log = updates.update_log(_documents(spark, [
        (1, "EURUSD", {0: 1.0}),
        (2, "EURUSD", {1: 1.1}), (2, "USDJPY", None),
        (3, "EURUSD", {2: 1.265}),              # exactly 15% above the day before
        (4, "USDJPY", {3: 150.0}),              # fine, but waits for the other pair
        (6, "EURUSD", {2: 1.12, 4: None}),      # corrected; a bar without a close
    ])).orderBy("run_date").collect()
    assert [tuple(r) for r in log] == [
        (_day(1), 1, 0, 0, True, _day(0)),
        (_day(2), 2, 1, 0, True, _day(1)),
        (_day(3), 1, 0, 1, False, _day(1)),
        (_day(4), 1, 0, 1, False, _day(1)),
        (_day(6), 1, 0, 0, True, _day(3)),
    ]


def test_no_publication_leaves_nothing_known(spark):
    documents = _documents(spark, [(1, "EURUSD", {0: 1.0, 1: 2.0})])
    log = updates.update_log(documents)
    assert [tuple(r)[3:] for r in log.collect()] == [(1, False, None)]
    assert updates.known_to_last_publication(documents, log).count() == 0
    assert updates.update_log(documents.limit(0)).count() == 0


def test_log_equals_a_replay_of_every_update(spark):
    rng = random.Random(5)
    closes = [1.0, 1.05, 1.1, 1.3, 0.0, None]
    documents = _documents(spark, [
        (rng.randrange(12), rng.choice(["EURUSD", "USDJPY"]),
         {rng.randrange(10): rng.choice(closes) for _ in range(rng.randrange(4))})
        for _ in range(40)]).cache()
    published_through = None
    for row in updates.update_log(documents).orderBy("run_date").collect():
        known = documents.where(utc_date("ingestion_time") <= row.run_date)
        candidates = series.return_candidates(
            upsert.upsert_rate_bars(stage_closes(known), columns=["close"]))
        wild = series.return_fail_rows(candidates).count()
        if wild == 0:
            published_through = series.kept_returns(candidates).agg(F.max("date")).first()[0]
        assert (row.violations, row.published, row.published_through) == (
            wild, wild == 0, published_through)
