"""What several text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrisk.session import new_work_dir

# A word is a run of anything but space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACES = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back: later steps
    start from the files, also when an executor is lost."""
    path = f"{new_work_dir(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def digest(*columns: Column) -> Column:
    """A 128-bit hash of the columns as a struct of two longs."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns of these names, in any letter case."""
    taken = {name.lower() for name in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with new names for all columns but the used ones, so that none
    clashes with a column that an operator adds for itself."""
    return df.select([F.col(f"`{c}`") if c in used else F.col(f"`{c}`").alias(f"_column{i}")
                      for i, c in enumerate(df.columns)])


def put_back(found: DataFrame, df: DataFrame) -> DataFrame:
    """``found`` with the names that the columns had in ``df`` before
    ``set_aside``."""
    names = {f"_column{i}": c for i, c in enumerate(df.columns)}
    return found.toDF(*(names.get(c, c) for c in found.columns))


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with more fields behind it."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def with_next(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``next``, a struct of the columns of the row that follows in
    ``order`` (null behind the last). The rows are dealt by ranges of the order,
    so no task holds more than its share; keep them narrow."""
    columns = rows.columns
    whole = F.struct(*order, *(c for c in columns if c not in order))
    ranged = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "next")
    heads = (ranged.groupBy("_part").agg(F.min(whole).alias("_head"))
             .select((F.lag("_part").over(Window.orderBy("_part"))).alias("_part"), "_head"))
    return (ranged.withColumn("next", F.lead(whole).over(Window.partitionBy("_part").orderBy(*order)))
            .join(F.broadcast(heads), "_part", "left")
            .select(*columns, F.coalesce("next", "_head").alias("next")))
