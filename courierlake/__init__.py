"""Delivery-platform warehouse on Spark.

The library turns the raw loads of an on-demand food-delivery platform
(order export, status audit log, GPS pings, payment settlement files and
the vendor onboarding sheet) into a star schema and a set of marts.

Layout:

* ``functions``  – column expressions (parsing, hashing, geodesy, calendar).
* ``sources``    – readers for landed files and tables with declared schemas,
  and writers for partitioned facts.
* ``operators``  – DataFrame -> DataFrame jobs: staging, facts, dimensions,
  marts, metrics and business questions.
* ``plans``      – one job per published table or report, taking
  ``(spark, tables_dir)``; they load the inputs and call the operators.
* ``streaming``  – Structured Streaming ingest jobs for pings, status events
  and settlement files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
