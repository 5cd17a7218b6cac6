"""Writers for published tables.

Results are written first and read back, which also cuts the lineage of later
stages. Tables that belong together are written to a folder of their own, the
version. Readers see it once all its tables are complete, so a write that fails
part way leaves the earlier version as it was. Earlier versions are kept; remove
them when no reader needs them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists", schema: StructType | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the stored table
    (read under ``schema`` when given, which skips reading file footers)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_missing(exc: Exception) -> bool:
    """True for the error of reading a table before its first write."""
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _latest_version(spark: SparkSession, warehouse: str) -> tuple[int, str | None]:
    """The number and folder of the version that readers see; 0 and None
    before the first."""
    try:
        log = spark.read.schema("version long, folder string").json(f"{warehouse}/published")
    except Exception as exc:
        if is_missing(exc):
            return 0, None
        raise
    latest = log.agg(F.max(F.struct("version", "folder"))).first()[0]
    return (0, None) if latest is None else tuple(latest)


def is_published(spark: SparkSession, warehouse: str) -> bool:
    """Whether readers can see any version yet."""
    return _latest_version(spark, warehouse.rstrip("/"))[1] is not None


def new_version(warehouse: str) -> str:
    """A folder name for tables that readers do not see yet."""
    return f"{warehouse}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Makes the tables in ``folder`` the ones that readers see, by adding one
    file to the log of versions. A warehouse has one writer at a time."""
    version, _ = _latest_version(spark, warehouse)
    row = spark.range(1).select(F.lit(version + 1).cast("long").alias("version"),
                                F.lit(folder.rsplit("/", 1)[-1]).alias("folder"))
    row.coalesce(1).write.mode("append").json(f"{warehouse}/published")


def published_table(spark: SparkSession, warehouse: str, name: str,
                    schema: StructType | None = None) -> DataFrame:
    """A table of the latest published version."""
    _, folder = _latest_version(spark, warehouse.rstrip("/"))
    if folder is None:
        raise ValueError(f"nothing is published in {warehouse} yet")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{warehouse.rstrip('/')}/versions/{folder}/{name}")


DAY_FOLDER = "day"


def export_daily_json(df: DataFrame, path: str, date_column: str = "date",
                      options: dict[str, str] | None = None) -> None:
    """Writes rows as JSON lines, one folder per date (``day=YYYY-MM-DD``).

    The date stays in every line, so each file is a self-describing daily
    file that the JSON readers can ingest again. Dynamic partition overwrite
    replaces only the date folders present in ``df``; folders of other dates
    stay untouched, and rewriting the same dates gives the same content.
    Rows are clustered by date first (a rebalance, which adaptive execution
    splits when one date is much larger than the rest), so a date folder
    gets few files.
    """
    day = F.date_format(F.col(date_column), "yyyy-MM-dd")
    writer = (df.withColumn(DAY_FOLDER, day).hint("rebalance", DAY_FOLDER)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.partitionBy(DAY_FOLDER).json(path)
