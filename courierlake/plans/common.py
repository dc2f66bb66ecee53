"""Building blocks shared by the jobs: the staged inputs every mart starts
from, built lazily from one landing folder, and the job parameters."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from courierlake.operators import drivers, gps, orders, settlements, vendors
from courierlake.session import shared_dir
from courierlake.sources import Tables

# Parameters of the daily run over the export taken on 2026-01-05 02:00 UTC.
SNAPSHOT_DATE = dt.date(2026, 1, 5)
RUN_AT = dt.datetime(2026, 1, 5, 2, 0, 0, tzinfo=dt.UTC)
AS_OF = dt.date(2026, 1, 5)
FIRST_WEEK = dt.date(2025, 7, 7)
LAST_WEEK = dt.date(2025, 12, 29)


class Staged:
    """Lazily built staging layer of one landing folder. Each property is a
    logical plan; nothing runs until an action."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.t = Tables(spark, tables_dir)
        self._shared_pings = None

    # orders -------------------------------------------------------------
    @property
    def order_fact(self) -> DataFrame:
        return orders.fact_order(self.t.order_snapshot, SNAPSHOT_DATE, RUN_AT)

    @property
    def audit_events(self) -> DataFrame:
        return orders.status_events_from_audit(self.t.status_audit)

    @property
    def stage_durations(self) -> DataFrame:
        return orders.stage_durations(self.t.status_audit)

    # pings --------------------------------------------------------------
    @property
    def pings(self) -> DataFrame:
        return gps.dedup_pings(gps.clean_pings(self.t.gps_pings_raw))

    @property
    def availability(self) -> DataFrame:
        return gps.availability_hourly(self.pings)

    @property
    def ghosting(self) -> DataFrame:
        return drivers.driver_ghosting(self.order_fact, self.t.status_audit, self.pings)

    def shared_pings(self) -> DataFrame:
        """Deduplicated pings written once as Parquet under the shared folder
        for jobs that read them more than once: the two consumers prune
        different columns, so Spark would otherwise run the deduplication
        shuffle over the whole log twice. Reading the written table back
        also cuts the lineage."""
        if self._shared_pings is None:
            path = run_dir(self.spark, self.tables_dir, "pings")
            self.pings.write.parquet(path)
            self._shared_pings = self.spark.read.parquet(path)
        return self._shared_pings

    @property
    def weekly(self) -> DataFrame:
        pings = self.shared_pings()
        availability = gps.availability_hourly(pings)
        ghosting = drivers.driver_ghosting(self.order_fact, self.t.status_audit, pings)
        return drivers.behavior_weekly(availability, ghosting)

    # settlements -------------------------------------------------------
    @property
    def settlements_clean(self) -> DataFrame:
        return settlements.clean_settlements(self.t.settlement_lines_raw)

    @property
    def settlement_fact(self) -> DataFrame:
        return settlements.match_settlements(self.settlements_clean, self.t.order_snapshot)

    # vendors -----------------------------------------------------------
    @property
    def vendor_clean(self) -> DataFrame:
        return vendors.clean_vendor_sheet(self.t.vendor_sheet)

    @property
    def vendor_dimension(self) -> DataFrame:
        return vendors.rebuild_dimension(self.vendor_clean)

    @property
    def fulfillment(self) -> DataFrame:
        from courierlake.operators.fulfillment import ops_fulfillment

        return ops_fulfillment(self.order_fact, self.t.status_audit, vendors.current_versions(self.vendor_dimension))


def run_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A fresh folder under the shared directory for one run of ``job``
    over ``tables_dir``."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/courierlake/{job}/{tag}/{uuid.uuid4().hex[:12]}"
