"""Entry point of the daily run.

Loads every source and rebuilds facts, dimensions and marts in dependency
order. Each step reads the tables the earlier steps wrote (so lineage is cut
at every table and nothing is computed twice), writes its own table, and is
skipped on a re-run when its table is already complete; a failed step
leaves the earlier tables complete and the later ones untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import assignments, audits, drivers, fulfillment, gps, orders, profitability, settlements, vendors
from courierlake.plans.common import RUN_AT, SNAPSHOT_DATE, Staged, run_dir
from courierlake.sources import Tables, publish_table, table_exists

STEPS = [
    "order_snapshot_load",
    "audit_status_events",
    "vendor_dimension_sync",
    "gps_ping_load",
    "settlement_load",
    "driver_availability_hourly",
    "driver_ghosting",
    "driver_behavior_weekly",
    "ops_fulfillment",
    "order_profitability",
    "pricing_signals_hourly",
]


class DailyRun:
    """The tables of one daily run under ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, snapshot_date=SNAPSHOT_DATE, run_at=RUN_AT):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.root = root.rstrip("/")
        self.snapshot_date = snapshot_date
        self.run_at = run_at

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def build(self, name: str):
        """Write the table of step ``name`` from the sources and earlier
        tables."""
        t, tab, path = self.t, self.table, self.path(name)
        if name == "order_snapshot_load":
            publish_table(orders.fact_order(t.order_snapshot, self.snapshot_date, self.run_at), path)
        elif name == "audit_status_events":
            publish_table(orders.status_events_from_audit(t.status_audit), path)
        elif name == "vendor_dimension_sync":
            # The daily run rebuilds from every sync at once; it yields the
            # same versions as replaying the syncs one by one.
            dim = vendors.rebuild_dimension(vendors.clean_vendor_sheet(t.vendor_sheet))
            publish_table(dim.select(*vendors.DIM_COLUMNS), path)
        elif name == "gps_ping_load":
            publish_table(gps.dedup_pings(gps.clean_pings(t.gps_pings_raw)), path, ["event_date"], derived=gps.written_ping_id())
        elif name == "settlement_load":
            fact = settlements.match_settlements(settlements.clean_settlements(t.settlement_lines_raw), t.order_snapshot)
            publish_table(fact.select(*settlements.FACT_COLUMNS), path)
        elif name == "driver_availability_hourly":
            publish_table(gps.availability_hourly(tab("gps_ping_load")), path)
        elif name == "driver_ghosting":
            g = drivers.driver_ghosting(tab("order_snapshot_load"), tab("audit_status_events"), tab("gps_ping_load"))
            publish_table(g, path)
        elif name == "driver_behavior_weekly":
            publish_table(drivers.behavior_weekly(tab("driver_availability_hourly"), tab("driver_ghosting")), path)
        elif name == "ops_fulfillment":
            current = vendors.current_versions(tab("vendor_dimension_sync"))
            f = fulfillment.ops_fulfillment(tab("order_snapshot_load"), tab("audit_status_events"), current)
            publish_table(f, path)
        elif name == "order_profitability":
            publish_table(profitability.order_profitability(tab("order_snapshot_load"), tab("settlement_load")), path)
        elif name == "pricing_signals_hourly":
            publish_table(
                fulfillment.pricing_signals_hourly(tab("ops_fulfillment"), tab("driver_availability_hourly")), path
            )
        else:
            raise KeyError(name)

    def run(self) -> DataFrame:
        """Run the unfinished steps in order; return one row per table with
        its row count."""
        for name in STEPS:
            if not table_exists(self.spark, self.path(name)):
                self.build(name)
        counts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in STEPS
        ]
        return reduce(DataFrame.unionByName, counts)


def warehouse_daily_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily refresh into ``root`` (a fresh run folder by default;
    pass the folder of a stopped run to resume it)."""
    return DailyRun(spark, tables_dir, root or run_dir(spark, tables_dir, "daily")).run()


def warehouse_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each link from a fact to a table it depends on: facts without a key,
    and facts whose key is missing there."""
    s = Staged(spark, tables_dir)
    offers = assignments.offers(s.t.assignment_attempts)
    events, lines = s.audit_events, s.settlement_fact
    parents = {
        "dim_customer": s.t.customer_profiles,
        # Every vendor of any sync has a version, be it a closed one.
        "vendor_dimension_sync": s.vendor_clean.filter("vendor_id is not null"),
        "dim_driver": s.t.driver_roster,
        "order_snapshot_load": s.order_fact,
    }
    links = [
        ("order_snapshot_load", s.order_fact, "customer_id", "dim_customer"),
        ("order_snapshot_load", s.order_fact, "vendor_id", "vendor_dimension_sync"),
        ("order_snapshot_load", s.order_fact, "driver_id", "dim_driver"),
        ("audit_status_events", events, "order_id", "order_snapshot_load"),
        ("fact_driver_assignment", offers, "order_id", "order_snapshot_load"),
        ("fact_driver_assignment", offers, "driver_id", "dim_driver"),
        ("gps_ping_load", s.pings, "driver_id", "dim_driver"),
        ("settlement_load", lines, "order_id", "order_snapshot_load"),
    ]
    rows = [
        audits.orphan_keys(fact, key, parents[parent]).select(
            F.lit(name).alias("fact_table"), F.lit(key).alias("key_column"), F.lit(parent).alias("parent_table"), "*"
        )
        for name, fact, key, parent in links
    ]
    return reduce(DataFrame.unionByName, rows)
