"""Order analytics on Spark.

Ingests nested JSON order records with Structured Streaming, keeps a live
order table, moves aged orders into a date-partitioned Parquet archive with a
running summary, and computes the order dashboard's figures (revenue,
payment, product, delivery, courier and warehouse metrics) in batch or on a
stream.  Every step is a DataFrame function built from Spark's own operators;
I/O sits at the edges in ``orderlake.sources``.

Layout:

- ``orderlake.schemas``    declared schemas of every table
- ``orderlake.functions``  column expressions (time parsing, money, JSON)
- ``orderlake.sources``    readers and writers (tables, CSV, JSON, topic)
- ``orderlake.operators``  DataFrame -> DataFrame steps (documents, metrics,
  retention)
- ``orderlake.plans``      composite jobs over a table folder (archive run,
  dashboard report, one job per named query)
- ``orderlake.streaming``  ingest and live metrics on a stream
"""

__version__ = "0.1.0"
