"""Jobs on fulfilment times, lateness and pricing signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import drivers, forecasts, fulfillment, metrics, questions
from courierlake.plans.common import AS_OF, Staged


def ops_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Staged(spark, tables_dir).fulfillment


def ops_fulfillment_with_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fulfilment mart with kitchen time, driver wait and food wasted."""
    s = Staged(spark, tables_dir)
    return fulfillment.with_stages(s.fulfillment, s.t.status_audit)


def pricing_signals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return fulfillment.pricing_signals_hourly(s.fulfillment, s.availability).select(
        "hour_ts",
        "neighborhood_canonical",
        "orders_placed",
        "late_orders",
        "cancelled_orders",
        "avg_delivery_cycle_minutes",
        "active_drivers",
        "orders_per_active_driver",
        "surge_signal",
    )


def pricing_signals_local_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    local = drivers.supply_by_area(s.pings, s.t.area_spellings)
    return fulfillment.pricing_signals_local(s.fulfillment, local, s.t.area_spellings).select(
        "hour_ts",
        "neighborhood_canonical",
        "orders_placed",
        "late_orders",
        "active_drivers",
        "orders_per_active_driver",
        "surge_signal",
    )


def late_rate_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfillment.late_rate(Staged(spark, tables_dir).fulfillment, ["neighborhood_canonical"])


def late_rate_by_geo_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return fulfillment.late_rate_by_geo_area(s.fulfillment, s.t.area_spellings)


def delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfillment.delivery_time_quantiles(Staged(spark, tables_dir).fulfillment)


def top_vendors_by_driver_wait(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    s = Staged(spark, tables_dir)
    wait = metrics.vendor_average(
        s.stage_durations, s.t.order_snapshot, "driver_wait_to_ready_minutes", "avg_driver_wait_minutes"
    )
    return questions.top_vendors_by_driver_wait(wait, n=n)


def cancellations_after_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    snap = s.t.order_snapshot.filter(F.col("order_id").isNotNull())
    return questions.cancellations_after_prep(snap, s.stage_durations).select(
        "month", "orders", "cancelled_orders", "cancelled_after_prep", "rate", "wasted_value"
    )


def cuisine_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.cuisine_trends(Staged(spark, tables_dir).fulfillment, AS_OF)


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per stage of late and punctual orders, by area."""
    s = Staged(spark, tables_dir)
    return fulfillment.late_delivery_causes(s.fulfillment, s.t.status_audit, s.t.area_spellings)


def demand_forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual orders per area and hour over the last four weeks."""
    s = Staged(spark, tables_dir)
    placed = fulfillment.with_area(s.fulfillment.filter("placed_ts is not null"), s.t.area_spellings)
    return forecasts.demand_forecast(placed, AS_OF - dt.timedelta(days=28), AS_OF - dt.timedelta(days=1))


def delivery_eta_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery time to promise when an order is placed, over the last four
    weeks."""
    return forecasts.delivery_promises(Staged(spark, tables_dir).fulfillment, AS_OF - dt.timedelta(days=28))
