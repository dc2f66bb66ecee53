"""Structured Streaming ingest jobs.

* :mod:`status_events` – idempotent ingest of audit status events;
* :mod:`pings` – retry-proof ping fact, and continuous hourly availability
  with a lateness bound;
* :mod:`settlements` – settlement files picked up as they land.

Every job reads landed files with a declared schema, keeps its progress in
a checkpoint folder and writes through sinks that make a restarted batch
overwrite, never duplicate, its own output.
"""
