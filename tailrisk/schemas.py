"""Declared schemas of the landed inputs and of the tables the jobs publish.

Inputs are read under these schemas instead of being inferred per run, so a
drifting file cannot change a table's columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One daily bar inside a rate document: close, high, low, transaction count,
# open, bar time (epoch milliseconds), volume, volume-weighted price.
BAR = T.StructType([
    T.StructField("c", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("t", T.LongType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("vw", T.DoubleType()),
])

# Envelope fields of a rate document that ingest keeps.
RATE_DOCUMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("results", T.ArrayType(BAR)),
])

# A landed rate document with its file lineage and drifted fields.
RAW_RATES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("results", T.ArrayType(BAR)),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("rescued_data", T.StringType()),
])

# Landed rate rows as a file reader hands them over (column order of the
# landed table).
LANDED_RATES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("results", T.ArrayType(BAR)),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("rescued_data", T.StringType()),
])

# Fields of one position line in a positions file.
POSITION_LINE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("position_size", T.DoubleType()),
    T.StructField("generated_at", T.StringType()),
])

# Landed position rows with lineage, as a file reader hands them over.
LANDED_POSITIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("position_size", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("rescued_data", T.StringType()),
])

# Landed files as whole texts.
LANDED_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

# Rate documents and position lines loaded from whole texts.
LOADED_RATES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("results", T.ArrayType(BAR)),
    T.StructField("unreadable_text", T.StringType()),
])

LOADED_POSITIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("position_size", T.DoubleType()),
    T.StructField("rescued_data", T.StringType()),
    T.StructField("unreadable_text", T.StringType()),
])

# Raw and current-state positions (generated_at is dropped on ingest).
RAW_POSITIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("position_size", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("rescued_data", T.StringType()),
])

PRICE = T.DecimalType(18, 6)
RETURN = T.DecimalType(18, 16)

# Typed bars: the staging table (all versions) and the current-state table.
BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("open", PRICE),
    T.StructField("close", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("number_of_transactions", T.IntegerType()),
    T.StructField("trading_volume", T.IntegerType()),
    T.StructField("vwap", PRICE),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("processed_time", T.TimestampType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("currency_pair", T.StringType()),
    T.StructField("base_size", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
])

# Column comments of the returns table.
RETURN_COMMENTS = {
    "date": "Trading date; Sunday bars are real trading days",
    "currency_pair": "Six-letter pair, base then quote, e.g. EURUSD",
    "close_rate": "Close of the day's current bar",
    "prev_close_rate": "Close of the pair's previous bar, however many days back",
    "daily_return": "Simple return: close_rate / prev_close_rate - 1",
    "processed_time": "Time of the run that computed the row",
}

RETURNS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("close_rate", PRICE),
    T.StructField("prev_close_rate", PRICE),
    T.StructField("daily_return", RETURN),
    T.StructField("processed_time", T.TimestampType(), nullable=False),
])

# Folder name of a month's rows (yyyy-MM) in tables partitioned by month.
MONTH = "date_month"

FACT_COLUMNS = [
    "date", "currency_pair", "desk", "position_size", "direction", "p05", "p95",
    "var_95_base_currency", "var_95_usd", "volatility_30d", "current_rate",
]

FACT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("position_size", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("p05", T.DoubleType()),
    T.StructField("p95", T.DoubleType()),
    T.StructField("var_95_base_currency", T.DoubleType()),
    T.StructField("var_95_usd", T.DoubleType()),
    T.StructField("volatility_30d", T.DoubleType()),
    T.StructField("current_rate", PRICE),
])
