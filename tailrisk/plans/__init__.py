"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame over
the landed tables in that folder (``rate_responses``, ``position_rows``,
``instruments``)."""
