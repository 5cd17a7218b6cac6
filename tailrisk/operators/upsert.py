"""Current state from an append-only history: the latest version per key.

The latest row is chosen by an aggregate (the maximum of a struct that leads
with the sequence column), not by a window. An aggregate combines rows on
the map side before the shuffle, so a key holding a large share of all rows
still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "_latest"


def latest_by_key(df: DataFrame, keys: Sequence[str], sequence: str = "ingestion_time",
                  tiebreak: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``sequence``.

    Rows whose key has a null part are left out. Among rows sharing the
    greatest sequence value the tie-break columns, then the remaining
    columns, decide, so the result does not depend on input order and exact
    repeats change nothing. Column order is kept.
    """
    keys = list(keys)
    lead = [sequence] + [c for c in tiebreak if c in df.columns and c != sequence]
    rest = [c for c in df.columns if c not in keys and c not in lead]
    packed = F.struct(*[F.col(c) for c in lead + rest])
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    latest = (df.where(not_null)
              .groupBy(*keys)
              .agg(F.max(packed).alias(_PACKED)))
    return latest.select(*[F.col(k) if k in keys else F.col(f"{_PACKED}.{k}").alias(k)
                           for k in df.columns])


# Among versions with the same ingestion time and file, the greater close
# wins first, so an upsert pruned to the close picks the same close as a
# full one.
BAR_TIEBREAK = ("source_file", "close")
BAR_KEY = ("date", "currency_pair")
POSITION_KEY = ("date", "currency_pair")


def latest_now_and_before(df: DataFrame, keys: Sequence[str], cutoff: Column,
                          sequence: str = "ingestion_time",
                          tiebreak: Sequence[str] = ("source_file",)) -> DataFrame:
    """One aggregate giving, per key, both the latest version overall
    (struct column ``now``) and the latest version whose ``sequence`` is
    before ``cutoff`` (``before``, null when there is none). Serves
    as-of comparisons with one scan and one shuffle of the history."""
    keys = list(keys)
    lead = [sequence] + [c for c in tiebreak if c in df.columns and c != sequence]
    rest = [c for c in df.columns if c not in keys and c not in lead]
    packed = F.struct(*[F.col(c) for c in lead + rest])
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return df.where(not_null).groupBy(*keys).agg(
        F.max(packed).alias("now"),
        F.max(F.when(F.col(sequence) < cutoff, packed)).alias("before"))


def latest_by_pair_and_desk(raw_positions: DataFrame, columns: Sequence[str]
                            ) -> tuple[DataFrame, DataFrame]:
    """Current positions keyed by (date, pair) and by (date, pair, desk)
    from one aggregation of the raw rows.

    The raw rows are reduced once per (date, pair, desk) — a null desk being
    its own group — to the greatest version struct; the date-and-pair state
    is the greatest of those per (date, pair), which equals reducing the raw
    rows directly because the maximum is associative. Only the reduced rows
    are shuffled a second time.
    """
    values = [c for c in columns if c not in ("date", "currency_pair", "desk")]
    order = ["ingestion_time", "source_file", "desk"] + \
        [c for c in values if c not in ("ingestion_time", "source_file")]
    packed = F.struct(*[F.col(c) for c in order])
    rows = raw_positions.where(F.col("date").isNotNull() & F.col("currency_pair").isNotNull())
    by_desk = rows.groupBy("date", "currency_pair", "desk").agg(F.max(packed).alias("_v"))
    by_pair = by_desk.groupBy("date", "currency_pair").agg(F.max("_v").alias("_v"))
    out = ["date", "currency_pair", "desk"] + [c for c in order if c != "desk"]

    def unpack(df: DataFrame) -> DataFrame:
        return df.select("date", "currency_pair",
                         *[F.col(f"_v.{c}").alias(c) for c in out[2:]])

    return unpack(by_pair), unpack(by_desk.where(F.col("desk").isNotNull()))


def version_of(both: DataFrame, which: str, columns: Sequence[str]) -> DataFrame:
    """The ``now`` or ``before`` version from ``latest_now_and_before`` as a
    table with ``columns`` (keys and value columns in that order)."""
    fields = set(both.schema[which].dataType.fieldNames())
    return both.where(F.col(which).isNotNull()).select(
        *[F.col(f"{which}.{c}").alias(c) if c in fields else F.col(c) for c in columns])


def upsert_rate_bars(staged_bars: DataFrame, processed_time: Column | None = None,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The current-state rates table: latest bar per (date, currency_pair).

    ``processed_time`` is the time of this run, stamped after the choice (a
    staged version's own processing time takes no part in it). ``columns``
    narrows the result (and the shuffled rows) to the listed value columns,
    for callers that need only some of them; the scan then reads only those.
    """
    if columns is not None:
        keep = list(BAR_KEY) + ["ingestion_time", "source_file"] + \
            [c for c in columns if c not in ("ingestion_time", "source_file")]
        return latest_by_key(staged_bars.select(*keep), list(BAR_KEY), tiebreak=BAR_TIEBREAK)
    stamp = processed_time if processed_time is not None else F.current_timestamp()
    cols = staged_bars.columns
    latest = latest_by_key(staged_bars.drop("processed_time"), list(BAR_KEY),
                           tiebreak=BAR_TIEBREAK)
    if "processed_time" not in cols:
        return latest
    return latest.select(*[stamp.alias(c) if c == "processed_time" else F.col(c) for c in cols])


def upsert_positions(raw_positions: DataFrame, keys: Sequence[str] = POSITION_KEY,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The current-state positions table: latest row per key.

    By default desk is not part of the key, so desks holding one pair on one
    date replace each other; pass ``keys`` with ``desk`` to keep them apart.
    ``generated_at`` is dropped. ``columns`` narrows the value columns as in
    ``upsert_rate_bars``; the tie-break keeps the table's column order, so
    the narrowed rows agree with the full ones.
    """
    cols = [c for c in raw_positions.columns if c != "generated_at"]
    if columns is not None:
        wanted = set(keys) | {"ingestion_time", "source_file"} | set(columns)
        cols = [c for c in cols if c in wanted]
    return latest_by_key(raw_positions.select(*cols), list(keys))


def apply_changes(current: DataFrame, changes: DataFrame,
                  keys: Sequence[str] = ("date", "currency_pair"),
                  sequence: str = "ingestion_time",
                  tiebreak: Sequence[str] = ("source_file",)) -> DataFrame:
    """A current-state table after a set of changed rows: per key, the newer
    of the stored and the changed versions. A change older than the stored
    version loses, so late arrivals of stale versions change nothing."""
    return latest_by_key(current.unionByName(changes.select(*current.columns)), list(keys),
                         sequence, tiebreak)
