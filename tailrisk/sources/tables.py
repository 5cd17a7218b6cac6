"""Batch readers for the landed tables of a tables folder.

A tables folder holds one Parquet dataset per landed input:
``rate_responses`` (one rate document per row, with file lineage),
``position_rows`` (one delivered position per row, with file lineage),
``instruments`` (the configured pair list), and ``rate_files`` and
``position_files`` (whole files as text, with file lineage). Each is read under its declared
schema, so only the columns a job selects are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrisk import schemas

RATE_RESPONSES = "rate_responses"
POSITION_ROWS = "position_rows"
INSTRUMENTS = "instruments"
RATE_FILES = "rate_files"
POSITION_FILES = "position_files"

_DECLARED = {
    RATE_RESPONSES: schemas.LANDED_RATES,
    POSITION_ROWS: schemas.LANDED_POSITIONS,
    INSTRUMENTS: schemas.INSTRUMENTS,
    RATE_FILES: schemas.LANDED_FILES,
    POSITION_FILES: schemas.LANDED_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read under its declared schema."""
    return spark.read.schema(_DECLARED[name]).parquet(table_path(tables_dir, name))


def rate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATE_RESPONSES)


def position_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSITION_ROWS)


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INSTRUMENTS)


def rate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATE_FILES)


def position_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSITION_FILES)
