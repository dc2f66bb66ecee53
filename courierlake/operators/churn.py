"""The first month of new drivers, and what those who left had in common."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.schemas import MONEY

MEASURES = ["active_hours", "offers", "accepted_offers", "avg_wait_minutes", "earnings"]


def first_month(
    roster: DataFrame,
    availability: DataFrame,
    offers: DataFrame,
    stages: DataFrame,
    payouts: DataFrame,
    first_start: dt.date,
    last_start: dt.date,
    days: int = 30,
) -> DataFrame:
    """One row per driver who started in the period: work, waiting at
    restaurants and pay in the first ``days`` days, and whether they had no
    active hour in the ``days`` after them (NULL if they never began).

    Each source is cut to the new drivers' own windows and summed per driver
    before the join back."""
    new = roster.filter(F.col("onboarding_date").between(F.lit(first_start), F.lit(last_start))).select("driver_id", "onboarding_date")

    def since_start(df: DataFrame, ts: str) -> DataFrame:
        return df.join(new, "driver_id").withColumn("_day", F.date_diff(F.to_date(ts), "onboarding_date"))

    in_first = F.col("_day").between(0, days - 1)
    hours = since_start(availability, "hour_ts").groupBy("driver_id").agg(
        F.count_if(in_first).alias("active_hours"), F.count_if(F.col("_day").between(days, 2 * days - 1)).alias("_later_hours")
    )
    offered = since_start(offers, "assigned_ts").filter(in_first)
    took = offered.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("offers"), F.count("accepted_ts").alias("accepted_offers")
    )
    waits = (
        offered.filter(F.col("accepted_ts").isNotNull())
        .select("driver_id", "order_id")
        .distinct()
        .join(stages.select("order_id", "driver_wait_to_pickup_minutes"), "order_id")
        .groupBy("driver_id")
        .agg(F.avg("driver_wait_to_pickup_minutes").alias("avg_wait_minutes"))
    )
    pay = since_start(payouts, "paid_at").filter(in_first).groupBy("driver_id").agg(F.sum("amount").alias("earnings"))
    all_ = new
    for part in (hours, took, waits, pay):
        all_ = all_.join(part, "driver_id", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("active_hours", "offers", "accepted_offers")}
    return all_.select(
        "driver_id",
        "onboarding_date",
        *[c.alias(n) for n, c in count.items()],
        "avg_wait_minutes",
        F.coalesce("earnings", F.lit(0)).cast(MONEY).alias("earnings"),
        F.when(count["active_hours"] > 0, F.col("_later_hours") == 0).alias("has_left"),
    )


def leavers_and_stayers(first_months: DataFrame) -> DataFrame:
    """One row per measure: its mean among drivers who left after the first month
    and among those who stayed, the number of drivers behind each, and the
    difference in standard deviations of all of them (positive: higher among
    leavers), so that measures of different scale can be ranked."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
    long = first_months.filter(F.col("has_left").isNotNull()).select("has_left", F.inline(values))
    left, stayed = (F.when(F.col("has_left") == x, F.col("value")) for x in (True, False))
    return long.groupBy("measure").agg(
        F.count(left).alias("drivers_left"),
        F.count(stayed).alias("drivers_stayed"),
        F.avg(left).alias("mean_left"),
        F.avg(stayed).alias("mean_stayed"),
        F.try_divide(F.avg(left) - F.avg(stayed), F.stddev("value")).alias("difference_in_sd"),
    )
