"""Forecasts from earlier days only: hourly demand per area, and the delivery
time to promise for an order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.operators.joins import left_join_spread

WEEK = 7
HISTORY_DAYS = 28

# Promised where nothing was delivered in the days before.
FIRST_PROMISE_MINUTES = 45.0
# Deliveries after which a vendor's or an hour's own lateness counts for half.
HALF_TRUST = 100
# Single deliveries count with at most this distance from the usual time.
MAX_DEVIATION_MINUTES = 30.0


def _days(first: dt.date, last: dt.date):
    return F.sequence(F.lit(first), F.lit(last))


def demand_forecast(placed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Orders (``area``, ``placed_ts``) per area and UTC hour of the days
    ``first_day`` to ``last_day``, beside the forecast made at the start of each
    day.

    The forecast is a product of three parts, each from orders placed before that
    day: the daily number of all orders in the last week, moved on by half a week
    of the growth between the last two weeks (its middle is four days old; growth
    is held between a half and one and a half); the area's share of the last 28
    days; and the hour's share of all earlier orders, for all areas together, as
    single areas have too few orders an hour.

    Orders are counted by area, day and hour first. Only these counts meet the
    forecast days, so the cost of that step does not grow with the orders."""
    counts = placed.groupBy("area", F.date_trunc("hour", "placed_ts").alias("hour_ts")).agg(F.count(F.lit(1)).alias("orders"))
    day = F.to_date("hour_ts")
    later = F.greatest(F.date_add(day, 1), F.lit(first_day))
    age = F.date_diff("day", F.to_date("hour_ts"))
    past = (
        counts.filter(day < F.lit(last_day))
        .withColumn("day", F.explode(F.sequence(later, F.lit(last_day))))
        .groupBy("day", "area", F.hour("hour_ts").alias("hour"))
        .agg(
            F.sum("orders").alias("ever"),
            *[
                F.sum(F.when(age.between(a, b), F.col("orders")).otherwise(0)).alias(name)
                for name, a, b in (("month", 1, HISTORY_DAYS), ("week", 1, WEEK), ("week_before", WEEK + 1, 2 * WEEK))
            ],
        )
    )
    of_day = past.groupBy("day").agg(*[F.sum(c).alias(f"all_{c}") for c in ("ever", "month", "week", "week_before")])
    of_area = past.groupBy("day", "area").agg(F.sum("month").alias("month"))
    of_hour = past.groupBy("day", "hour").agg(F.sum("ever").alias("ever"))
    # One order a day more in both weeks keeps the growth of few orders near 1.
    growth = F.least(F.lit(1.5), F.greatest(F.lit(0.5), (F.col("all_week") + WEEK) / (F.col("all_week_before") + WEEK)))
    level = F.col("all_week") / WEEK * F.pow(growth, F.lit(4 / WEEK))
    shares = F.try_divide("month", "all_month") * F.try_divide("ever", "all_ever")
    grid = (
        counts.select("area")
        .distinct()
        .withColumn("day", F.explode(_days(first_day, last_day)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_ts", F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400 + F.col("hour") * 3_600))
    )
    return (
        grid.join(of_day, "day", "left")
        .join(of_area, ["day", "area"], "left")
        .join(of_hour, ["day", "hour"], "left")
        .join(counts, ["area", "hour_ts"], "left")
        .select(
            "area",
            "hour_ts",
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            F.coalesce(level * shares, F.lit(0.0)).alias("forecast_orders"),
        )
    )


def _following_days(day: Column) -> Column:
    """The days whose history ``day`` belongs to."""
    return F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, HISTORY_DAYS)))


def _usual_minutes(delivered: DataFrame) -> DataFrame:
    """(day, usual): the median of all deliveries in the days before ``day``, to
    a tenth of a minute. Equal times are counted first, so that the cost does not
    grow with the number of deliveries."""
    counts = delivered.groupBy("delivered_day", F.round("minutes", 1).alias("minutes")).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.withColumn("day", _following_days(F.col("delivered_day")))
        .groupBy("day")
        .agg(F.percentile("minutes", F.lit(0.5), F.col("n")).alias("usual"))
    )


def _own_lateness(deviations: DataFrame, key: str, out: str) -> DataFrame:
    """(``key``, day, ``out``): by how many minutes deliveries of ``key`` took
    longer than usual in the days before ``day``, held towards 0 while there are
    few of them."""
    daily = deviations.filter(F.col(key).isNotNull()).groupBy(key, "delivered_day").agg(F.sum("deviation").alias("sum"), F.count(F.lit(1)).alias("n"))
    return (
        daily.withColumn("day", _following_days(F.col("delivered_day")))
        .groupBy(key, "day")
        .agg((F.sum("sum") / (F.sum("n") + HALF_TRUST)).alias(out))
    )


def delivery_promises(fulfillment: DataFrame, first_day: dt.date) -> DataFrame:
    """The delivery time to promise for each order placed from ``first_day`` on,
    beside the minutes that it took.

    A promise is the median of the last 28 days, moved by how much slower or
    faster the order's vendor and the hour of the day were in that time. It rests
    on deliveries that ended before the order's UTC day, so neither the order's own
    course nor anything later changes it."""
    minutes = F.col("delivery_cycle_minutes")
    orders = fulfillment.select(
        "order_id", "vendor_id", "placed_ts", minutes.alias("delivery_minutes"), F.to_date("placed_ts").alias("day"), F.hour("placed_ts").alias("hour")
    ).filter(F.col("placed_ts") >= F.lit(first_day).cast("timestamp"))
    delivered = fulfillment.filter(minutes.isNotNull()).select(
        "vendor_id", F.hour("placed_ts").alias("hour"), F.to_date("delivered_ts").alias("delivered_day"), minutes.alias("minutes")
    )
    # The first promises need 28 days, and what was usual on those another 28.
    delivered = delivered.filter(F.col("delivered_day") >= F.lit(first_day - dt.timedelta(days=2 * HISTORY_DAYS)))
    usual = _usual_minutes(delivered)
    off = F.col("minutes") - F.col("usual")
    deviations = delivered.join(usual.withColumnRenamed("day", "delivered_day"), "delivered_day").withColumn(
        "deviation", F.greatest(F.lit(-MAX_DEVIATION_MINUTES), F.least(F.lit(MAX_DEVIATION_MINUTES), off))
    )
    of_vendor = _own_lateness(deviations, "vendor_id", "vendor_late").withColumnRenamed("day", "late_day")
    of_hour = _own_lateness(deviations, "hour", "hour_late")
    known = orders.join(usual, "day", "left").join(of_hour, ["hour", "day"], "left")
    known = left_join_spread(known, of_vendor, "vendor_id", "order_id", F.col("day") == F.col("late_day"))
    promise = F.coalesce("usual", F.lit(FIRST_PROMISE_MINUTES)) + F.coalesce("vendor_late", F.lit(0.0)) + F.coalesce("hour_late", F.lit(0.0))
    return known.select("order_id", "placed_ts", "delivery_minutes", F.greatest(promise, F.lit(1.0)).alias("promised_eta_minutes"))
