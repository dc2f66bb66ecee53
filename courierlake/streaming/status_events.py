"""Idempotent ingest of audit status events.

Each micro-batch folds its rows by event key (order, status, time; NULL
time is one value), appends the keys not yet in the event table, and
records per key how many copies it saw and the earliest load time. The
event table holds each event once however often the audit log re-sends
it; copies and first load time are summed over the per-batch tallies when
the table is read, so they do not depend on arrival order. Re-sent copies
arrive within ``resend_days`` of the first, so the lookup of known events
only reads the event table's recent ``first_ingest_date`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators.orders import AUDIT_SOURCE, status_events_from_audit
from courierlake.schemas import STATUS_AUDIT
from courierlake.sources.sinks import path_exists
from courierlake.streaming.common import batch_dir, file_stream, run_to_end

KEY = ["order_id", "status", "status_ts"]


def _fold(batch: DataFrame) -> DataFrame:
    ev = status_events_from_audit(batch)
    return ev.groupBy(*KEY).agg(
        F.first("event_id").alias("event_id"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, resend_days: int = 5) -> None:
    """Process one micro-batch of audit rows (see module docstring)."""
    folded = _fold(batch)
    folded.write.mode("overwrite").parquet(batch_dir(f"{root}/tally", batch_id))
    folded = spark.read.parquet(batch_dir(f"{root}/tally", batch_id))
    events_path = f"{root}/events"
    new = folded
    if path_exists(spark, events_path):
        lo = folded.agg(F.min("first_ingested_at")).first()[0]
        known = spark.read.parquet(events_path).filter(F.col("batch") != batch_id)
        if lo is not None:
            known = known.filter(F.col("first_ingest_date") >= F.date_sub(F.lit(lo).cast("date"), resend_days))
        cond = None
        for k in KEY:
            c = folded[k].eqNullSafe(known[k])
            cond = c if cond is None else cond & c
        new = folded.join(known.select(*KEY), cond, "left_anti")
    new = new.select(
        "event_id", *KEY, F.to_date("first_ingested_at").alias("first_ingest_date")
    )
    new.write.mode("overwrite").partitionBy("first_ingest_date").parquet(batch_dir(events_path, batch_id))


def start(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None, resend_days: int = 5):
    """Start the ingest over the audit files landing under ``landing``
    (trigger ``availableNow``: consume what has landed, then stop)."""
    stream = file_stream(spark, landing, STATUS_AUDIT, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, root, resend_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    run_to_end(start(spark, landing, root, checkpoint, files_per_batch))


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """The ingested events: one row per event with the earliest load time
    and the number of audit rows folded into it."""
    events = spark.read.parquet(f"{root}/events").select("event_id", *KEY)
    tally = spark.read.parquet(f"{root}/tally")
    sums = tally.groupBy(*KEY).agg(
        F.min("first_ingested_at").alias("first_ingested_at"), F.sum("copies").alias("copies")
    )
    cond = None
    for k in KEY:
        c = events[k].eqNullSafe(sums[k])
        cond = c if cond is None else cond & c
    j = events.join(sums, cond, "left")
    return j.select(
        "event_id",
        events["order_id"],
        events["status"],
        events["status_ts"],
        F.lit(AUDIT_SOURCE).alias("event_source"),
        "first_ingested_at",
        F.col("copies").cast("bigint").alias("copies"),
    )
