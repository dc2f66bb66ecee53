"""How much of their online time drivers spend on orders, and how many orders
they carry at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions.calendar import MICROS_PER_MINUTE

HOUR = "INTERVAL 1 HOUR"
INSTANT = "INTERVAL 1 MICROSECOND"


def busy_segments(offers: DataFrame) -> DataFrame:
    """Disjoint stretches ``[from_ts, to_ts)`` with the number of orders that the
    driver carried, from accepted offers that ended after they began.

    A sweep over starts and ends: each start adds one order, each end takes one
    away (ends first at equal times), and between two neighbouring times the
    number stays. Offers are cut at full hours, so one window holds one hour of
    one driver whatever the length of the offers."""
    took = offers.filter(F.col("driver_id").isNotNull() & (F.col("accepted_ts") < F.col("dropoff_ts")))
    hours = F.sequence(
        F.date_trunc("hour", "accepted_ts"),
        F.date_trunc("hour", F.col("dropoff_ts") - F.expr(INSTANT)),
        F.expr(HOUR),
    )
    cut = took.select("driver_id", "accepted_ts", "dropoff_ts", F.explode(hours).alias("hour_ts"))
    begin = F.greatest("accepted_ts", "hour_ts")
    end = F.least(F.col("dropoff_ts"), F.col("hour_ts") + F.expr(HOUR))
    changes = F.array(
        F.struct(begin.alias("from_ts"), F.lit(1).alias("change")), F.struct(end.alias("from_ts"), F.lit(-1).alias("change"))
    )
    sweep = Window.partitionBy("driver_id", "hour_ts").orderBy("from_ts", "change")
    return (
        cut.select("driver_id", "hour_ts", F.inline(changes))
        .withColumn("orders", F.sum("change").over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("to_ts", F.lead("from_ts").over(sweep))
        .filter((F.col("orders") > 0) & (F.col("from_ts") < F.col("to_ts")))
        .drop("change")
    )


def utilization_daily(offers: DataFrame, pings: DataFrame, seconds_per_ping: float = 30.0) -> DataFrame:
    """One row per driver and UTC day with busy time or a ping: minutes with at
    least one order (several at once count once), idle minutes (one ping outside
    busy time stands for 30 s), the most orders carried at once, and the busy
    share of both."""
    busy = busy_segments(offers)
    on_orders = busy.groupBy("driver_id", F.to_date("hour_ts").alias("activity_date")).agg(
        F.sum(F.unix_micros("to_ts") - F.unix_micros("from_ts")).alias("_busy"),
        F.max("orders").alias("max_parallel_orders"),
    )
    seen = pings.filter(F.col("driver_id").isNotNull()).select("driver_id", F.date_trunc("hour", "ping_ts").alias("hour_ts"), "ping_ts")
    # Segments are disjoint: a ping meets one at most.
    inside = (F.col("ping_ts") >= F.col("from_ts")) & (F.col("ping_ts") < F.col("to_ts"))
    same_hour = (F.col("p.driver_id") == F.col("b.driver_id")) & (F.col("p.hour_ts") == F.col("b.hour_ts"))
    idle = (
        seen.alias("p")
        .join(busy.alias("b"), same_hour & inside, "left")
        .groupBy("p.driver_id", F.to_date("p.hour_ts").alias("activity_date"))
        .agg(F.count_if(F.col("b.from_ts").isNull()).alias("_idle_pings"))
    )
    busy_minutes = F.coalesce("_busy", F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    idle_minutes = F.coalesce("_idle_pings", F.lit(0)) * F.lit(seconds_per_ping / 60.0)
    return on_orders.join(idle, ["driver_id", "activity_date"], "full").select(
        "driver_id",
        "activity_date",
        busy_minutes.alias("busy_minutes"),
        idle_minutes.alias("idle_minutes"),
        F.coalesce("max_parallel_orders", F.lit(0)).cast("bigint").alias("max_parallel_orders"),
        (busy_minutes / (busy_minutes + idle_minutes)).alias("utilization"),
    )
