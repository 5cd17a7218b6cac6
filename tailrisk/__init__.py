"""tailrisk: daily FX market-risk analytics on Spark.

The package turns landed rate documents and position rows into a one-day 95%
historical Value-at-Risk fact table and the report datasets built on it.

Layout:

- ``functions``: column expressions (dates, pair texts, VaR formulas, labels).
- ``sources``: readers for landed tables and JSON files, and table sinks.
- ``operators``: DataFrame -> DataFrame building blocks (upsert, quality
  rules, return series, tail quantiles, VaR, reports, audits).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental ingest and refresh with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
