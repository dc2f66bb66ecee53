"""Fulfilment mart (cycle time, lateness, cancellation timing) and the
hourly pricing signals built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.functions import micros_between, minutes_between, week_start
from courierlake.operators.broadcasting import broadcast_if_small
from courierlake.operators.joins import left_join_spread
from courierlake.operators.orders import first_status_times

LATE_MINUTES = 45
MICROS_PER_MINUTE = 60_000_000

FULFILLMENT_COLUMNS = [
    "order_id",
    "customer_id",
    "vendor_id",
    "driver_id",
    "neighborhood_canonical",
    "cuisine_type",
    "placed_ts",
    "delivered_ts",
    "cancelled_ts",
    "delivery_cycle_minutes",
    "is_late_delivery_45m",
    "delivery_time_bucket",
    "cancel_after_minutes",
    "kitchen_time_minutes",
    "driver_wait_time_minutes",
    "cancelled_after_food_prepared",
]


def _bucket(us: Column) -> Column:
    m = MICROS_PER_MINUTE
    return (
        F.when(us.isNull(), "UNKNOWN")
        .when(us <= 30 * m, "0-30")
        .when(us <= 45 * m, "31-45")
        .when(us <= 60 * m, "46-60")
        .otherwise("60+")
    )


def ops_fulfillment(orders: DataFrame, events: DataFrame, vendor_current: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """One row per order: milestone times (earliest event of each status,
    else the order's own timestamp), fractional cycle minutes, lateness
    (strictly over ``late_minutes``; thresholds compared in microseconds),
    time bucket, cancellation timing, and the vendor's current area and
    cuisine."""
    ev = first_status_times(events, ["PLACED", "DELIVERED", "CANCELLED"])
    v = vendor_current.select("vendor_id", "neighborhood_canonical", "cuisine_type")
    j = left_join_spread(orders.join(ev, "order_id", "left"), v, "vendor_id", spread="order_id")
    j = j.select(
        "order_id",
        "customer_id",
        "vendor_id",
        "driver_id",
        "neighborhood_canonical",
        "cuisine_type",
        F.coalesce("placed_ts", "created_at").alias("placed_ts"),
        F.coalesce("delivered_ts", "delivered_at").alias("delivered_ts"),
        F.coalesce("cancelled_ts", "cancelled_at").alias("cancelled_ts"),
    )
    us = micros_between("placed_ts", "delivered_ts")
    out = j.select(
        *j.columns,
        minutes_between("placed_ts", "delivered_ts").alias("delivery_cycle_minutes"),
        (us > late_minutes * MICROS_PER_MINUTE).alias("is_late_delivery_45m"),
        _bucket(us).alias("delivery_time_bucket"),
        minutes_between("placed_ts", "cancelled_ts").alias("cancel_after_minutes"),
        F.lit(None).cast("double").alias("kitchen_time_minutes"),
        F.lit(None).cast("double").alias("driver_wait_time_minutes"),
        F.lit(None).cast("boolean").alias("cancelled_after_food_prepared"),
    )
    return out.select(*FULFILLMENT_COLUMNS)


def with_stages(fulfillment: DataFrame, audit: DataFrame) -> DataFrame:
    """The fulfilment mart with kitchen time (COOKING to READY), driver wait
    (ARRIVED_AT_VENDOR to PICKED_UP) and whether a cancellation came after the
    food was ready, from each status's earliest audit time."""
    stages = ("COOKING", "READY", "ARRIVED_AT_VENDOR", "PICKED_UP")
    times = (
        audit.filter(F.col("status").isin(*stages) & F.col("status_ts").isNotNull())
        .groupBy("order_id")
        .agg(*[F.min(F.when(F.col("status") == s, F.col("status_ts"))).alias(f"_{s}") for s in stages])
    )
    ready_first = F.coalesce(F.col("_READY") < F.col("cancelled_ts"), F.lit(False))
    filled = {
        "kitchen_time_minutes": minutes_between("_COOKING", "_READY"),
        "driver_wait_time_minutes": minutes_between("_ARRIVED_AT_VENDOR", "_PICKED_UP"),
        "cancelled_after_food_prepared": F.when(F.col("cancelled_ts").isNotNull(), ready_first),
    }
    return fulfillment.join(times, "order_id", "left").withColumns(filled).select(*FULFILLMENT_COLUMNS)


def hourly_demand(fulfillment: DataFrame) -> DataFrame:
    """Orders placed, late and cancelled, and mean cycle time, per
    placement hour and neighbourhood (NULL its own group)."""
    return fulfillment.groupBy(
        F.date_trunc("hour", "placed_ts").alias("hour_ts"), "neighborhood_canonical"
    ).agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.count_if(F.col("is_late_delivery_45m")).alias("late_orders"),
        F.count("cancelled_ts").alias("cancelled_orders"),
        F.avg("delivery_cycle_minutes").alias("avg_delivery_cycle_minutes"),
    )


def fleet_supply(availability: DataFrame) -> DataFrame:
    """Active drivers per hour, fleet-wide: driver-hour rows counted, the
    NULL-driver group as one."""
    return availability.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("active_drivers"))


def surge_signal(placed: Column, late: Column, drivers: Column) -> Column:
    """First match: LOW_VOLUME (< 5 orders), NO_SUPPLY (no drivers),
    SERVICE_DEGRADED (late / placed >= 0.30), DRIVER_SCARCITY
    (placed / drivers >= 2.0), NORMAL. Ratios compared in integers."""
    return (
        F.when(placed < 5, "LOW_VOLUME")
        .when(drivers == 0, "NO_SUPPLY")
        .when(late * 10 >= placed * 3, "SERVICE_DEGRADED")
        .when(placed >= drivers * 2, "DRIVER_SCARCITY")
        .otherwise("NORMAL")
    )


def pricing_signals(demand: DataFrame, supply: DataFrame, supply_keys=("hour_ts",)) -> DataFrame:
    """Demand rows with supply attached (0 when none) and the surge label.
    Only hours with orders appear."""
    j = demand.join(supply, list(supply_keys), "left").withColumn(
        "active_drivers", F.coalesce(F.col("active_drivers"), F.lit(0)).cast("bigint")
    )
    placed, late, drivers = F.col("orders_placed"), F.col("late_orders"), F.col("active_drivers")
    return j.withColumns(
        {
            "orders_per_active_driver": F.when(drivers > 0, placed / drivers),
            "surge_signal": surge_signal(placed, late, drivers),
        }
    )


def pricing_signals_hourly(fulfillment: DataFrame, availability: DataFrame) -> DataFrame:
    """Hourly demand per neighbourhood against fleet-wide supply. The supply
    side is one row per hour of the data's time span (8,784 a year at most,
    whatever the data volume); it is an aggregate, so adaptive execution
    sees its real size after the aggregation and broadcasts it then, without
    a hint that would skip the size check."""
    return pricing_signals(hourly_demand(fulfillment), fleet_supply(availability))


def pricing_signals_local(fulfillment: DataFrame, local_supply: DataFrame, spellings: DataFrame) -> DataFrame:
    """As :func:`pricing_signals_hourly`, with the supply of the demand
    neighbourhood's own area (mapped through the spelling table)."""
    demand = hourly_demand(fulfillment)
    sp = broadcast_if_small(
        spellings.select(F.col("spelling").alias("neighborhood_canonical"), F.col("neighborhood_canonical").alias("_area"))
    )
    demand = demand.join(sp, "neighborhood_canonical", "left")
    supply = local_supply.select("hour_ts", F.col("neighborhood_canonical").alias("_area"), "active_drivers")
    return pricing_signals(demand, supply, ("hour_ts", "_area")).drop("_area")


def late_rate(fulfillment: DataFrame, by) -> DataFrame:
    """Share of delivered orders over the lateness threshold per group."""
    d = fulfillment.filter(F.col("delivery_cycle_minutes").isNotNull())
    return d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery_45m")).alias("late_orders"),
    ).withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


def with_area(fulfillment: DataFrame, spellings: DataFrame) -> DataFrame:
    """Adds ``area``: the area that the vendor's neighbourhood spelling maps to,
    else 'UNMAPPED'."""
    sp = broadcast_if_small(
        spellings.select(F.col("spelling").alias("neighborhood_canonical"), F.col("neighborhood_canonical").alias("_area"))
    )
    mapped = fulfillment.join(sp, "neighborhood_canonical", "left")
    return mapped.withColumn("area", F.coalesce("_area", F.lit("UNMAPPED"))).drop("_area")


def late_rate_by_geo_area(fulfillment: DataFrame, spellings: DataFrame) -> DataFrame:
    f = with_area(fulfillment, spellings).select(
        "area",
        week_start("placed_ts").alias("week_start_date"),
        "delivery_cycle_minutes",
        "is_late_delivery_45m",
    )
    return late_rate(f, ["area", "week_start_date"])


def delivery_time_quantiles(fulfillment: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cycle time per
    neighbourhood and week (Greenwald-Khanna sketch of ``percentile_approx``:
    bounded memory per group, rank error about n / accuracy)."""
    d = fulfillment.filter(F.col("delivery_cycle_minutes").isNotNull())
    q = F.percentile_approx("delivery_cycle_minutes", [0.5, 0.9], accuracy)
    return (
        d.groupBy("neighborhood_canonical", week_start("placed_ts").alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "neighborhood_canonical",
            "week_start_date",
            "orders",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
        )
    )


def late_delivery_causes(fulfillment: DataFrame, audit: DataFrame, spellings: DataFrame) -> DataFrame:
    """Late orders of each area beside its punctual ones: mean minutes from
    placing to acceptance (dispatch), on to the restaurant (approach), until
    pick-up (wait) and to the customer (ride). Only orders with all three
    milestones in the audit log are measured, so the means add up."""
    delivered = with_area(fulfillment.filter(F.col("delivery_cycle_minutes").isNotNull()), spellings)
    times = first_status_times(audit, ["ACCEPTED", "ARRIVED_AT_VENDOR", "PICKED_UP"])
    stages = ["placed_ts", "accepted_ts", "arrived_at_vendor_ts", "picked_up_ts", "delivered_ts"]
    measured = F.col("accepted_ts").isNotNull() & F.col("arrived_at_vendor_ts").isNotNull() & F.col("picked_up_ts").isNotNull()
    names = ["dispatch", "approach", "wait", "ride"]
    means = [
        F.avg(F.when(measured, minutes_between(a, b))).alias(f"avg_{name}_minutes") for name, a, b in zip(names, stages, stages[1:])
    ]
    return (
        delivered.join(times, "order_id", "left")
        .groupBy("area", F.col("is_late_delivery_45m").alias("is_late"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(measured).alias("measured_orders"), *means)
    )
