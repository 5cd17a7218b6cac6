"""From rate documents to typed daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrisk import schemas
from tailrisk.functions.dates import epoch_ms_to_date
from tailrisk.functions.pairs import ticker_to_pair


def explode_bars(raw: DataFrame) -> DataFrame:
    """One row per element of ``results``; a null or empty array gives none.

    Keeps the document's ticker and lineage next to each ``bar`` struct.
    """
    return raw.select("ticker", "source_file", "ingestion_time",
                      F.explode("results").alias("bar"))


def normalize_bars(exploded: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Names and types the fields of exploded bars.

    Prices become decimal(18,6) (rounded half up), the transaction count an
    int, the volume an int truncated toward zero. The date is the UTC
    calendar date of the bar time and the pair comes from the ticker.
    """
    b = F.col("bar")
    stamp = processed_time if processed_time is not None else F.current_timestamp()
    return exploded.select(
        epoch_ms_to_date(b["t"]).alias("date"),
        ticker_to_pair(F.col("ticker")).alias("currency_pair"),
        b["o"].cast(schemas.PRICE).alias("open"),
        b["c"].cast(schemas.PRICE).alias("close"),
        b["h"].cast(schemas.PRICE).alias("high"),
        b["l"].cast(schemas.PRICE).alias("low"),
        b["n"].cast("int").alias("number_of_transactions"),
        b["v"].cast("int").alias("trading_volume"),
        b["vw"].cast(schemas.PRICE).alias("vwap"),
        F.col("source_file"),
        F.col("ingestion_time"),
        stamp.alias("processed_time"),
    )


def stage_rate_bars(raw: DataFrame, processed_time: Column | None = None) -> DataFrame:
    """Typed bars of every document, all delivered versions kept."""
    return normalize_bars(explode_bars(raw), processed_time)


def stage_closes(raw: DataFrame) -> DataFrame:
    """Date, pair and close of every delivered bar, with lineage.

    Equal to the corresponding columns of ``stage_rate_bars``, but the bar
    time and close are taken as arrays of fields (``results.t``,
    ``results.c``) before exploding, so the scan reads only those two bar
    fields instead of every field of every bar.
    """
    zipped = F.arrays_zip(F.col("results.t").alias("t"), F.col("results.c").alias("c"))
    exploded = raw.select("ticker", "source_file", "ingestion_time",
                          F.explode(zipped).alias("bar"))
    return exploded.select(
        epoch_ms_to_date(F.col("bar.t")).alias("date"),
        ticker_to_pair(F.col("ticker")).alias("currency_pair"),
        F.col("bar.c").cast(schemas.PRICE).alias("close"),
        "source_file", "ingestion_time")


def bar_dates(raw: DataFrame) -> DataFrame:
    """Date and pair of every delivered bar that the current-state table can hold.
    Reads no bar field but the time; repeated deliveries repeat a row."""
    dates = raw.select(ticker_to_pair(F.col("ticker")).alias("currency_pair"),
                       F.explode("results.t").alias("t"))
    return dates.select(epoch_ms_to_date("t").alias("date"), "currency_pair").where(
        F.col("date").isNotNull() & F.col("currency_pair").isNotNull())
