"""Jobs over the GPS ping log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import gps
from courierlake.operators.incremental import PingPartitionStore, merge_pings
from courierlake.plans.common import Staged, run_dir
from courierlake.schemas import GPS_PINGS_RAW
from courierlake.sources import publish_table
from courierlake.sources.sinks import read_or_empty, scratch_folder

log = logging.getLogger(__name__)

REJECTS = (
    "source_file string, source_row_number bigint, ingested_at timestamp, driver_id bigint, "
    "ping_ts string, latitude string, longitude string, reason string"
)

class RejectedRowsError(ValueError):
    """A strict load found rows it cannot type."""


def _add_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Adds rejects to those of earlier loads, none twice. Only rejects from the
    same time of loading are compared; files of other loads are skipped by their
    statistics, so old rejects cost nothing."""
    first, last = rejects.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    line = ["source_file", "source_row_number"]
    known = read_or_empty(spark, path, REJECTS).filter(F.col("ingested_at").between(first, last)).select(*line).distinct()
    publish_table(rejects.join(known, line, "left_anti"), path, mode="append")


def load_pings(spark: SparkSession, raw: DataFrame, fact_path: str, rejects_path: str, strict: bool = False) -> dict:
    """One load of raw pings into the ping fact, partitioned by
    ``event_date``. Late pings join those that earlier loads left on their
    day, and retried copies are dropped across loads, so successive loads
    give the same fact as one load of everything. Rejects are kept beside the
    fact. Returns the load report: rows rejected for an unreadable time, rows
    with another problem. A ``strict`` load refuses to write the fact when any
    time is unreadable.

    The log is read twice: once for the rejects, which also tells the event dates
    that the load touches, and once for the fact."""
    seen = Observation()
    typed = gps.type_with_rejects(raw).observe(seen, F.collect_set("event_date").alias("dates"))
    with scratch_folder(spark, f"{fact_path.rstrip('/')}_staging") as staging:
        gps.ping_rejects(typed).write.parquet(f"{staging}/rejects")
        rejected = spark.read.schema(REJECTS).parquet(f"{staging}/rejects")
        counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
        _add_rejects(spark, rejected, rejects_path)
        report = {
            "rejected_time": counts.get("NULL_TIME", 0) + counts.get("BAD_TIME", 0),
            "flagged_other": sum(v for k, v in counts.items() if k not in ("NULL_TIME", "BAD_TIME")),
            "by_reason": counts,
        }
        if strict and report["rejected_time"]:
            raise RejectedRowsError(f"{report['rejected_time']} pings have no readable time; see {rejects_path}")
        merge_pings(spark, gps.clean_pings(raw), fact_path, f"{staging}/merged", touched=seen.get["dates"])
    log.info("ping load report: %s", report)
    return report


def gps_ping_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The hourly load over the whole landed log: typed, deduplicated pings
    written as the event-date partitioned ping fact under ``out`` (a fresh
    run folder by default), rejects beside it."""
    root = out or run_dir(spark, tables_dir, "gps_ping_load")
    load_pings(spark, Staged(spark, tables_dir).t.gps_pings_raw, f"{root}/ping_fact", f"{root}/ping_rejects")
    fact = spark.read.schema(gps.PING_FACT).parquet(f"{root}/ping_fact")
    return fact.select(*gps.PING_COLUMNS)


def gps_ping_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's quarantine: raw pings with a problem and its reason."""
    return gps.ping_rejects(gps.type_with_rejects(Staged(spark, tables_dir).t.gps_pings_raw))


def gps_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps.duplicate_audit(gps.clean_pings(Staged(spark, tables_dir).t.gps_pings_raw))


def driver_availability_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Staged(spark, tables_dir).availability


def active_driver_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps.active_minutes(Staged(spark, tables_dir).pings)


def distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps.distance_travelled(Staged(spark, tables_dir).pings)


def late_pings_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps.late_pings(Staged(spark, tables_dir).pings)


def late_ping_partition_refresh(spark: SparkSession, tables_dir: str, loads_per_batch: int = 24 * 31) -> DataFrame:
    """Replays the landed log as successive hourly loads through
    :class:`PingPartitionStore` and reports per event date the pings, late
    pings and refreshes. ``loads_per_batch`` groups consecutive loads into
    one refresh (the final state does not depend on it); the default takes
    about a month of hourly loads per refresh."""
    store = PingPartitionStore(spark, run_dir(spark, tables_dir, "ping_refresh"))
    raw = spark.read.schema(GPS_PINGS_RAW).parquet(Staged(spark, tables_dir).t.path("gps_pings_raw"))
    store.refresh_all(raw, loads_per_batch=loads_per_batch)
    return store.summary()


def gps_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retried pings that deduplication keeps, since their last digits changed."""
    return gps.near_copies(Staged(spark, tables_dir).pings)
