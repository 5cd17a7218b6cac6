"""Incremental ingest of landed files with Structured Streaming.

Each ingest is a file stream under a declared schema, appended to a Parquet
table with a checkpoint and run with ``trigger(availableNow=True)``: a run
takes every file not seen before, commits, and stops. The Parquet sink's
commit log and the checkpoint together make a restart after a stop neither
lose nor repeat files. Warn rules are counted with ``observe`` and the rows
are kept.

Two landing formats are supported:

- ``json``: the files as delivered. One rate document per file (``wholetext``)
  or one position per line. Lineage comes from the hidden ``_metadata``
  column; fields outside the declared schema, or whose value does not fit
  its declared type, are kept as JSON text in ``rescued_data`` (for rate
  documents also those inside a bar, under the key ``results[i]``).
- ``table``: Parquet files of rows that already carry lineage and rescued
  data, as a file reader hands them over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import (DataStreamReader, StreamingQuery,
                                   StreamingQueryListener)

from tailrisk import schemas
from tailrisk.functions.json_text import object_fields, object_lists
from tailrisk.sources.landing import with_file_lineage
from tailrisk.operators.quality import (position_ingest_rules, rate_ingest_rules,
                                        expect_warn)

RAW_RATE_COLUMNS = [f.name for f in schemas.RAW_RATES.fields]
RAW_POSITION_COLUMNS = [f.name for f in schemas.RAW_POSITIONS.fields]


def _mistyped(key: Column, parsed: Column, declared: T.StructType) -> Column:
    """True for a declared non-string field whose parsed value is null."""
    cond = F.lit(False)
    for field in declared.fields:
        if field.dataType != T.StringType():
            cond = cond | ((key == F.lit(field.name)) & parsed[field.name].isNull())
    return cond


def _drifted(raw: Column, parsed: Column, declared: T.StructType) -> Column:
    """Entries of a raw JSON object (as a string map) that are unknown to
    ``declared`` or whose value did not parse to the declared type."""
    known = [f.name for f in declared.fields]
    return F.map_filter(raw, lambda k, v: ~k.isin(*known)
                        | (v.isNotNull() & _mistyped(k, parsed, declared)))


def _drifted_bars(text: Column, parsed_results: Column) -> Column:
    """Drifted fields inside individual bars, as entries ``results[i]`` ->
    JSON text of that bar's drifted fields; an empty map when there are
    none."""
    raw_bars = object_lists(text, "results")
    per_bar = F.zip_with(raw_bars, parsed_results,
                         lambda m, p: _drifted(m, p, schemas.BAR))
    entries = F.transform(per_bar, lambda m, i: F.struct(
        F.concat(F.lit("results["), i.cast("string"), F.lit("]")).alias("key"),
        F.when(F.size(m) > 0, F.to_json(m)).alias("value")))
    found = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return F.coalesce(found, F.create_map().cast("map<string,string>"))


def _rescued(text: Column, parsed: Column, declared: T.StructType,
             nested: Column | None = None) -> Column:
    """JSON text of the top-level fields of ``text`` that are unknown to
    ``declared`` or whose value did not parse to the declared type (plus
    ``nested`` entries); null when there are none. Text that is no JSON
    object, such as a truncated line, is kept as it came."""
    raw = object_fields(text)
    extra = _drifted(raw, parsed, declared)
    if nested is not None:
        extra = F.map_concat(F.coalesce(extra, F.create_map().cast("map<string,string>")),
                             nested)
    return (F.when(raw.isNull() & (F.trim(text) != ""), text)
            .when(F.size(extra) > 0, F.to_json(extra)))


# File-source options callers may want on large landing folders, for example
# {"cleanSource": "archive", "sourceArchiveDir": ...} to move taken files out
# of the listing, or {"maxFileAge": "7d"}.
SourceOptions = dict[str, str]


def file_stream(spark: SparkSession, max_files_per_trigger: int | None,
                options: SourceOptions | None = None) -> DataStreamReader:
    """A stream reader that takes at most so many files per micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_rate_landing(spark: SparkSession, path: str, fmt: str = "json",
                      max_files_per_trigger: int | None = None,
                      options: SourceOptions | None = None) -> DataFrame:
    """Streaming rows of the raw rates table from a landing path or glob."""
    reader = file_stream(spark, max_files_per_trigger, options)
    if fmt == "table":
        landed = reader.schema(schemas.LANDED_RATES).parquet(path)
        return landed.select(*RAW_RATE_COLUMNS)
    text = reader.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), schemas.RATE_DOCUMENT)
    docs = with_file_lineage(text, full_path=True).select(
        F.col("value"), parsed.alias("doc"), "source_file", "ingestion_time")
    return docs.select(
        F.col("doc.ticker").alias("ticker"), F.col("doc.results").alias("results"),
        "source_file", "ingestion_time",
        _rescued(F.col("value"), F.col("doc"), schemas.RATE_DOCUMENT,
                 _drifted_bars(F.col("value"), F.col("doc.results"))).alias("rescued_data"))


def read_position_landing(spark: SparkSession, path: str, fmt: str = "json",
                          max_files_per_trigger: int | None = None,
                          options: SourceOptions | None = None) -> DataFrame:
    """Streaming rows of the raw positions table from a landing path or glob
    (``generated_at`` dropped)."""
    reader = file_stream(spark, max_files_per_trigger, options)
    if fmt == "table":
        landed = reader.schema(schemas.LANDED_POSITIONS).parquet(path)
        return landed.select(*RAW_POSITION_COLUMNS)
    lines = reader.text(path).where(F.length(F.trim("value")) > 0)
    parsed = F.from_json(F.col("value"), schemas.POSITION_LINE)
    rows = with_file_lineage(lines, full_path=False).select(
        F.col("value"), parsed.alias("row"), "source_file", "ingestion_time")
    return rows.select(
        *[F.col(f"row.{c}").alias(c) for c in
          ("date", "currency_pair", "desk", "direction", "position_size")],
        "source_file", "ingestion_time",
        _rescued(F.col("value"), F.col("row"), schemas.POSITION_LINE).alias("rescued_data"))


def start_append(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Starts appending a stream to a Parquet table; the query processes what
    is available now and then stops by itself."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(table_path))


def start_file_load(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                    parse: Callable[[DataFrame], DataFrame],
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts appending the parsed rows of whole files, landed as a table of
    texts, to a raw table. ``parse`` turns the texts into the table's rows."""
    landed = (file_stream(spark, max_files_per_trigger).schema(schemas.LANDED_FILES)
              .parquet(landing))
    return start_append(parse(landed), table_path, checkpoint)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Waits until every query has stopped, then raises the first failure.

    Independent streams started together run side by side in one session.
    """
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as exc:  # keep waiting for the others, then re-raise
            errors.append(exc)
    if errors:
        raise errors[0]


class RuleCounts(StreamingQueryListener):
    """Adds up the warn-rule counts of streams as their batches finish, however
    many batches a run takes. Streams started inside the context are counted."""

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self._totals: dict[str, Counter] = {}
        self._ended: dict[str, Event] = {}

    def __enter__(self) -> RuleCounts:
        self._streams.addListener(self)
        return self

    def __exit__(self, *error: object) -> None:
        self._streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        total = self._totals.setdefault(str(event.progress.runId), Counter())
        for metrics in event.progress.observedMetrics.values():
            total.update({key: int(value or 0) for key, value in metrics.asDict().items()})

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()

    def of(self, query: StreamingQuery, patience: float = 300) -> dict[str, int]:
        """The counts of a stream that has stopped. Its last events may still
        be on their way for up to ``patience`` seconds."""
        run = str(query.runId)
        if not self._ended.setdefault(run, Event()).wait(patience):
            raise TimeoutError(f"no end of stream {run} was reported")
        return dict(self._totals.get(run, {}))


RATE_RULES_NAME = "rate_ingest_rules"
POSITION_RULES_NAME = "position_ingest_rules"


def start_rate_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      fmt: str = "json", max_files_per_trigger: int | None = None,
                      options: SourceOptions | None = None) -> StreamingQuery:
    """Starts appending new rate documents to the raw rates table, counting
    the warn rules as observed metrics."""
    reader = read_rate_landing(spark, landing, fmt, max_files_per_trigger, options)
    observed = expect_warn(reader, rate_ingest_rules(), RATE_RULES_NAME)
    return start_append(observed, table_path, checkpoint)


def start_position_ingest(spark: SparkSession, landing: str, table_path: str,
                          checkpoint: str, fmt: str = "json",
                          max_files_per_trigger: int | None = None,
                          options: SourceOptions | None = None) -> StreamingQuery:
    """Starts appending new position rows to the raw positions table."""
    reader = read_position_landing(spark, landing, fmt, max_files_per_trigger, options)
    observed = expect_warn(reader, position_ingest_rules(), POSITION_RULES_NAME)
    return start_append(observed, table_path, checkpoint)


def ingest_rates(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                 fmt: str = "json", max_files_per_trigger: int | None = None) -> dict[str, int]:
    """Appends new rate documents to the raw rates table; returns this run's
    warn-rule counts (``valid_ticker``, ``valid_results``, ``total_rows``)."""
    with RuleCounts(spark) as rules:
        query = start_rate_ingest(spark, landing, table_path, checkpoint, fmt,
                                  max_files_per_trigger)
        query.awaitTermination()
        return rules.of(query)


def ingest_positions(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                     fmt: str = "json", max_files_per_trigger: int | None = None
                     ) -> dict[str, int]:
    """Appends new position rows to the raw positions table; returns this
    run's warn-rule counts."""
    with RuleCounts(spark) as rules:
        query = start_position_ingest(spark, landing, table_path, checkpoint, fmt,
                                      max_files_per_trigger)
        query.awaitTermination()
        return rules.of(query)
