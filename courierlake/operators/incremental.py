"""Late-data refresh of the event-date partitioned ping fact.

Pings keep arriving for earlier days (a phone reconnects, a retry lands a
day later). After each hourly load, every event date the load touched is
recomputed from everything loaded so far, and only those partitions are
rewritten:

1. type the new rows and list the event dates they touch (a handful);
2. read the fact's rows of those dates (partition pruning), union the new
   rows and deduplicate (the same first-copy rule as the full load, so the
   outcome equals a full rebuild);
3. write the result to a staging folder, then overwrite just those
   partitions of the fact (dynamic partition overwrite) and of the hourly
   availability table;
4. append the loads applied, with the dates they touched, to a load log.

Untouched partitions are never rewritten. A restart skips the loads the log
already holds, and re-applying a load reproduces the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import gps
from courierlake.session import small_splits
from courierlake.sources.sinks import publish_table, read_or_empty, scratch_folder, table_exists, write_partitions

LOG = "ingested_at timestamp, event_date date"
HOURLY = f"{gps.AVAILABILITY}, is_active_in_hour boolean, event_date date"


def merge_pings(spark: SparkSession, typed: DataFrame, fact_path: str, staged_path: str, touched: list | None = None) -> list:
    """Adds typed pings to the ping fact at ``fact_path``: the event dates
    they touch are deduplicated together with the pings already there and
    replaced; other dates stay as they are. Returns the touched dates, which
    are looked up unless the caller knows them."""
    if touched is None:
        touched = [r[0] for r in typed.select("event_date").distinct().collect() if r[0] is not None]
    old = read_or_empty(spark, fact_path, gps.PING_FACT).filter(F.col("event_date").isin(touched))
    if not touched or old.isEmpty():
        with small_splits(typed.sparkSession):
            write_partitions(gps.dedup_pings(typed), fact_path, ["event_date"], gps.written_ping_id())
        return touched
    old = old.select(
        "driver_id", "ping_ts", "latitude", "longitude", "battery_level", "event_date",
        F.round("latitude", 5).cast("decimal(18,5)").alias("latitude_5"),
        F.round("longitude", 5).cast("decimal(18,5)").alias("longitude_5"),
        "source_file", "source_row_number", "ingested_at",
    )
    # Staged first: the partitions being read are the ones replaced.
    merged = gps.dedup_pings(old.unionByName(typed.select(*old.columns)))
    with small_splits(typed.sparkSession):
        publish_table(merged, staged_path, partition_by=["event_date"], derived=gps.written_ping_id())
    write_partitions(spark.read.parquet(staged_path), fact_path, ["event_date"], rebalance=False)
    return touched


class PingPartitionStore:
    """The ping fact (``<root>/ping_fact``), hourly availability
    (``<root>/availability_hourly``), both partitioned by ``event_date``, and
    the load log (``<root>/load_log``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_path = f"{self.root}/ping_fact"
        self.hourly_path = f"{self.root}/availability_hourly"
        self.log_path = f"{self.root}/load_log"

    # state ---------------------------------------------------------------
    def fact(self) -> DataFrame:
        return read_or_empty(self.spark, self.fact_path, gps.PING_FACT)

    def hourly(self) -> DataFrame:
        return read_or_empty(self.spark, self.hourly_path, HOURLY)

    def load_log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG)

    def applied_loads(self) -> set:
        """Load times in microseconds since 1970 UTC: as Python datetimes
        they would depend on the zone of the process."""
        return {r[0] for r in self.load_log().select(F.unix_micros("ingested_at")).distinct().collect()}

    # refresh -------------------------------------------------------------
    def apply(self, new_raw: DataFrame, batch_id: str) -> list:
        """Apply one batch of raw pings (one or more whole loads). Returns the
        event dates refreshed."""
        typed = gps.type_pings(new_raw).groupBy("ingested_at").agg(F.collect_set("event_date").alias("dates"))
        entries = [(r["at"], sorted(r["dates"])) for r in typed.select(F.unix_micros("ingested_at").alias("at"), "dates").collect()]
        touched = sorted({d for _, dates in entries for d in dates})
        with scratch_folder(self.spark, f"{self.root}/_staging") as staging:
            merge_pings(self.spark, gps.clean_pings(new_raw), self.fact_path, f"{staging}/ping_fact", touched)
        if touched:
            fresh = self.fact().filter(F.col("event_date").isin(touched))
            hourly = gps.availability_hourly(fresh).withColumn("event_date", F.to_date("hour_ts"))
            write_partitions(hourly, self.hourly_path, ["event_date"])
        # One row per load and date; a load without a readable ping has no date.
        log = self.spark.createDataFrame(entries, "at long, dates array<date>")
        log = log.select(F.timestamp_micros("at").alias("ingested_at"), F.explode_outer("dates").alias("event_date"))
        publish_table(log.coalesce(1), f"{self.log_path}/batch={batch_id}")
        return touched

    def refresh_all(self, raw: DataFrame, loads_per_batch: int = 1) -> None:
        """Apply, in time order, every load of ``raw`` not yet in the log,
        ``loads_per_batch`` loads at a time (1 = one refresh per hourly
        load). The list of load times is small: one per load."""
        done = self.applied_loads()
        loads = sorted(r[0] for r in raw.select(F.unix_micros("ingested_at")).distinct().collect())
        pending = [t for t in loads if t not in done]
        for i in range(0, len(pending), loads_per_batch):
            chunk = pending[i : i + loads_per_batch]
            batch_id = f"{chunk[0]}-{chunk[-1]}"
            if table_exists(self.spark, f"{self.log_path}/batch={batch_id}"):
                continue
            lo, hi = [F.timestamp_micros(F.lit(t)) for t in (chunk[0], chunk[-1])]
            new = raw.filter(F.col("ingested_at").between(lo, hi))
            self.apply(new, batch_id)

    def summary(self) -> DataFrame:
        """Per event date: pings in the fact, late pings (loaded on a later
        UTC date) and the number of loads that touched the date."""
        fact = self.fact().groupBy("event_date").agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.to_date("ingested_at") > F.col("event_date")).alias("late_pings"),
        )
        refreshes = (
            self.load_log()
            .filter(F.col("event_date").isNotNull())
            .groupBy("event_date")
            .agg(F.count_distinct("ingested_at").alias("refreshes"))
        )
        return fact.join(refreshes, "event_date", "left").select(
            "event_date", "pings", "late_pings", F.coalesce("refreshes", F.lit(0)).cast("bigint").alias("refreshes")
        )

