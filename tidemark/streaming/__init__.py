"""Structured Streaming forms of the analyses.

Each analysis is one streaming query (see :mod:`tidemark.streaming.job`).  A
row's lateness is judged by the largest event time of all rows that arrived
before it, exactly and whatever the micro-batches.  Results and whatever is
still open are written once per batch under the session's
``spark.checkpoint.dir``, so a stopped job goes on without loss or repeats.
"""
