"""tidemark: event-time analytics for shop, web and payment event logs on Spark.

The package turns raw event tables (behaviour logs, access logs, app
marketing events, ad clicks, logins, order events and payment receipts) into
leaderboards, traffic counts, fraud warnings, timeout reports and payment
reconciliations.  Every job is a DataFrame plan: it is declared with the
DataFrame API so that Catalyst can prune columns, push filters into the
Parquet scan and pick join strategies, and it runs the same on a laptop and on
a large cluster.

Layout:

* ``sources``    typed readers for the event tables and parsers for raw lines
* ``functions``  column expressions (trimming, time buckets, hashes, reports)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the analyses, one function per result table
* ``streaming``  Structured Streaming forms of the analyses
"""

__all__ = ["session"]
