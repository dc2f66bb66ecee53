"""Answers to the business questions: slow restaurants, late
neighbourhoods, repeat ghosting, wasted food, retention, cuisine trends and
time to first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import month_start
from courierlake.operators.quantiles import exact_percentile
from courierlake.schemas import MONEY


def top_vendors_by_driver_wait(wait: DataFrame, n: int = 10, min_orders: int = 10) -> DataFrame:
    """The ``n`` vendors with the longest mean driver wait among those with
    at least ``min_orders`` measured orders (ties by vendor id). A top-n
    report: Spark keeps the n best rows per partition and merges them."""
    q = wait.filter(F.col("orders_measured") >= min_orders)
    order = [F.col("avg_driver_wait_minutes").desc(), F.col("vendor_id").asc()]
    top = q.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("wait_rank"),
        "vendor_id",
        "orders_measured",
        "avg_driver_wait_minutes",
    )


def repeat_ghosting_drivers(weekly: DataFrame, min_weeks: int = 2) -> DataFrame:
    high = weekly.filter((F.col("driver_week_status") == "HIGH_GHOSTING") & F.col("driver_id").isNotNull())
    return (
        high.groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("high_weeks"),
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
            F.sum("ghosted_orders").cast("bigint").alias("ghosted_orders"),
        )
        .filter(F.col("high_weeks") >= min_weeks)
    )


def cancellations_after_prep(orders: DataFrame, durations: DataFrame) -> DataFrame:
    j = orders.join(durations.select("order_id", "cancelled_after_food_prepared"), "order_id", "left")
    wasted = F.col("cancelled_after_food_prepared")
    return (
        j.groupBy(month_start("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("cancelled_at").alias("cancelled_orders"),
            F.count_if(wasted).alias("cancelled_after_prep"),
            F.coalesce(F.sum(F.when(wasted, F.col("subtotal_amount"))), F.lit(0)).cast(MONEY).alias("wasted_value"),
        )
        .withColumn("rate", F.col("cancelled_after_prep") / F.col("orders"))
    )


def month1_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each (channel, first-order month) cohort that orders again
    in the next calendar month. Order months are reduced to distinct
    (customer, month) pairs before the semi-join."""
    cohort = customers.filter(F.col("first_order_at").isNotNull()).select(
        "customer_id", "acquisition_channel", month_start("first_order_at").alias("cohort_month")
    )
    active = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("created_at").alias("_m"))
        .distinct()
    )
    nxt = cohort.withColumn("_m", F.add_months("cohort_month", 1))
    retained = nxt.join(active, ["customer_id", "_m"], "left_semi").select("customer_id").withColumn("_ret", F.lit(True))
    j = cohort.join(retained, "customer_id", "left")
    return (
        j.groupBy("acquisition_channel", "cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.count_if(F.col("_ret")).alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("cohort_size"))
    )


def cuisine_trends(fulfillment: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly order counts of the last three full months before ``as_of``
    and their least-squares slope ((m3 - m1) / 2 for three points)."""
    first = (dt.date(as_of.year, as_of.month, 1) - dt.timedelta(days=1)).replace(day=1)
    first = (first - dt.timedelta(days=1)).replace(day=1)
    first = (first - dt.timedelta(days=1)).replace(day=1)
    months = []
    m = first
    for _ in range(3):
        months.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    f = fulfillment.filter(F.col("cuisine_type").isNotNull()).select(
        "cuisine_type", month_start("placed_ts").alias("_m")
    ).filter(F.col("_m").isin(months))
    counts = f.groupBy("cuisine_type").agg(
        *[F.count_if(F.col("_m") == F.lit(mm)).alias(f"m{i + 1}_orders") for i, mm in enumerate(months)]
    )
    slope = (F.col("m3_orders") - F.col("m1_orders")) / F.lit(2.0)
    return counts.withColumn("slope", slope).withColumn("is_falling", F.col("slope") < 0)


def time_to_first_order(customers: DataFrame) -> DataFrame:
    """Per channel: customers, those who never ordered, and the exact
    median (linear interpolation) of days from sign-up to first order,
    computed with a distributed rank rather than by gathering a channel's
    values in one task."""
    days = (F.unix_micros("first_order_at") - F.unix_micros("signup_at")) / F.lit(86_400_000_000.0)
    counts = customers.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("first_order_at").isNull()).alias("never_ordered"),
    )
    ordered = customers.filter(F.col("first_order_at").isNotNull()).select("acquisition_channel", days.alias("_days"))
    med = exact_percentile(ordered, ["acquisition_channel"], "_days", 0.5).withColumnRenamed("percentile", "median_days")
    return counts.join(
        med, counts["acquisition_channel"].eqNullSafe(med["acquisition_channel"]), "left"
    ).select(counts["acquisition_channel"], "customers", "never_ordered", "median_days")
