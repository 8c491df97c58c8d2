"""logmetrics: Spark jobs for web access logs and application-server telemetry.

The package turns raw queue messages of access-log lines into typed clean rows,
counts traffic, turns management readings of application servers into metrics,
alerts and time-series points, and offers the keyed transforms (word count,
top-k, join, cogroup) the log jobs are built from.

Layout:

- ``sources``: table, text, queue and stream readers.
- ``functions``: column expressions shared by the operators (log times, line
  protocol, numbers, ordering helpers).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sinks``: versioned tables, upserts, line-protocol and queue transports.
- ``streaming``: Structured Streaming jobs that reuse the operators.
- ``plans``: end-to-end jobs of the form ``job(spark, folder) -> DataFrame``
  that read the input tables from a folder.
"""

__all__ = ["session"]
