"""File lineage and schema handling for landed files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_file_lineage(df: DataFrame, full_path: bool = True) -> DataFrame:
    """Adds ``source_file`` (the full path, or only the file name) and
    ``ingestion_time`` (the file's modification time) from the hidden
    ``_metadata`` column of a file-based source."""
    name = "_metadata.file_path" if full_path else "_metadata.file_name"
    return df.select("*", F.col(name).alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("ingestion_time"))


def infer_schema_once(spark: SparkSession, sample_path: str, store_path: str,
                      fmt: str = "json", **options: str) -> StructType:
    """The schema stored at ``store_path``; inferred from ``sample_path`` and
    stored there the first time.

    Inferring on every run lets one drifting file change a table's columns;
    inferring once and reusing the stored schema pins them, and fields that
    do not fit are rescued by the readers instead.
    """
    try:
        stored = spark.read.text(store_path, wholetext=True).first()
    except Exception as exc:  # no stored schema yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = None
    if stored is not None:
        return StructType.fromJson(json.loads(stored[0]))
    schema = spark.read.options(**options).format(fmt).load(sample_path).schema
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(store_path)
    return schema
