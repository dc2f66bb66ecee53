"""Jobs over the order export and the status audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import carts, dimensions, metrics, orders
from courierlake.plans.common import RUN_AT, SNAPSHOT_DATE, Staged, run_dir
from courierlake.sources import publish_table


def order_snapshot_load(
    spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE, run_at=RUN_AT, out: str | None = None
) -> DataFrame:
    """Daily load of the order export into the order fact at ``out`` (a
    fresh run folder by default): the fact is replaced by this snapshot,
    every row stamped with the snapshot date and the load time. Loading the
    same export twice gives the same table."""
    s = Staged(spark, tables_dir)
    fact = orders.fact_order(s.t.order_snapshot, snapshot_date, run_at)
    path = out or run_dir(spark, tables_dir, "order_fact")
    publish_table(fact, path)
    return spark.read.parquet(path).select(*orders.ORDER_FACT_COLUMNS)


def order_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PLACED, DELIVERED and CANCELLED events from the export's timestamps."""
    return orders.status_events_from_orders(Staged(spark, tables_dir).t.order_snapshot)


def status_events_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`order_status_events` plus ACCEPTED, ARRIVED_AT_VENDOR and
    PICKED_UP from the export's milestone columns."""
    return orders.status_events_from_orders(
        Staged(spark, tables_dir).t.order_snapshot, orders.BASE_MILESTONES + orders.EXTRA_MILESTONES
    )


def audit_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit row as a status event with id and lineage."""
    return Staged(spark, tables_dir).audit_events


def order_stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kitchen time, driver wait and cancellation after preparation."""
    return Staged(spark, tables_dir).stage_durations


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.time_in_status(Staged(spark, tables_dir).t.status_audit)


def status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return orders.status_reconciliation(s.t.order_snapshot, s.t.status_audit)


def order_items_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_items(Staged(spark, tables_dir).t.order_snapshot)


def cart_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Staged(spark, tables_dir).t.order_snapshot
    return orders.cart_reconciliation(snap)


def order_calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.calendar_keys(Staged(spark, tables_dir).order_fact)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_date_between(spark, Staged(spark, tables_dir).t.order_snapshot.select("created_at"))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day dimension (one row per second); independent of the data."""
    return dimensions.dim_time(spark)


def total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_orders(Staged(spark, tables_dir).order_fact)


def gross_app_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gross_app_revenue(Staged(spark, tables_dir).order_fact)


def late_delivery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.late_delivery_rate(Staged(spark, tables_dir).order_fact)


def kitchen_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return metrics.vendor_average(s.stage_durations, s.t.order_snapshot, "kitchen_time_minutes", "avg_kitchen_minutes")


def driver_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return metrics.vendor_average(
        s.stage_durations, s.t.order_snapshot, "driver_wait_to_ready_minutes", "avg_driver_wait_minutes"
    )


def cancel_after_prep_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    snap = s.t.order_snapshot.filter(F.col("order_id").isNotNull())
    return metrics.cancel_after_prep_rate(s.stage_durations, snap)


def order_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit milestones beside the export's own timestamps, per order."""
    s = Staged(spark, tables_dir)
    return orders.status_timeline(s.t.order_snapshot, s.t.status_audit)


def cart_layout_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and type of value that the JSON carts have ever had."""
    return carts.cart_layouts(Staged(spark, tables_dir).t.order_snapshot)
