"""Driver assignment fact (one row per offer of an order to a driver) and
the dispatch metrics on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import haversine_m, seconds_between
from courierlake.operators.intervals import pings_in_window

KEY = ["order_id", "driver_id", "assignment_attempt"]
TIMES = ["assigned_ts", "accepted_ts", "rejected_ts", "pickup_arrival_ts", "dropoff_ts"]


def latest_offer(attempts: DataFrame) -> DataFrame:
    """One row per offer key: exact repeats collapse, and among differing
    rows the latest ``assigned_ts`` wins (ties: non-NULL acceptance first,
    then the remaining times for a stable choice)."""
    w = Window.partitionBy(*KEY).orderBy(
        F.col("assigned_ts").desc_nulls_last(),
        F.col("accepted_ts").isNull().asc(),
        *[F.col(c).desc_nulls_last() for c in TIMES[1:]],
    )
    return attempts.select(*KEY, *TIMES).distinct().withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def offers(attempts: DataFrame) -> DataFrame:
    """Latest row per offer with its outcome: ACCEPTED, else REJECTED, else
    EXPIRED (timed out)."""
    outcome = (
        F.when(F.col("accepted_ts").isNotNull(), "ACCEPTED")
        .when(F.col("rejected_ts").isNotNull(), "REJECTED")
        .otherwise("EXPIRED")
    )
    return latest_offer(attempts).withColumn("outcome", outcome)


def fact_driver_assignment(
    attempts: DataFrame, pings: DataFrame, window_minutes: int = 10, move_m: float = 50.0
) -> DataFrame:
    """Offers with their outcome and, for accepted ones, the first ping in
    ``[accepted_ts, accepted_ts + window)`` more than ``move_m`` metres from
    the window's first ping (pings without coordinates ignored)."""
    offered = offers(attempts)
    located = pings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    anchors = offered.filter(F.col("outcome") == "ACCEPTED").select(*KEY, "accepted_ts")
    pairs = pings_in_window(anchors, located, "accepted_ts", window_minutes)
    w = Window.partitionBy(*KEY).orderBy("ping_ts", "latitude", "longitude").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pairs = pairs.withColumns(
        {"_lat0": F.first("latitude").over(w), "_lon0": F.first("longitude").over(w)}
    )
    moved = haversine_m("_lat0", "_lon0", "latitude", "longitude") > move_m
    first_move = pairs.groupBy(*KEY).agg(F.min(F.when(moved, F.col("ping_ts"))).alias("first_move_ts"))
    return offered.join(first_move, KEY, "left").select(*KEY, *TIMES, "outcome", "first_move_ts")


def acceptance_rate(fact: DataFrame) -> DataFrame:
    return fact.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("outcome") == "ACCEPTED").alias("accepted"),
        F.count_if(F.col("outcome") == "REJECTED").alias("rejected"),
        F.count_if(F.col("outcome") == "EXPIRED").alias("expired"),
    ).withColumn("acceptance_rate", F.col("accepted") / F.col("offers"))


def assignment_ghosting_rate(fact: DataFrame) -> DataFrame:
    acc = fact.filter(F.col("outcome") == "ACCEPTED")
    return acc.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("first_move_ts").isNull()).alias("no_move"),
    ).withColumn("ghosting_rate", F.col("no_move") / F.col("accepted"))


def avg_time_to_accept(fact: DataFrame) -> DataFrame:
    acc = fact.filter(F.col("outcome") == "ACCEPTED")
    return acc.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.avg(seconds_between("assigned_ts", "accepted_ts")).alias("avg_seconds_to_accept"),
    )


def log_repeats(attempts: DataFrame) -> DataFrame:
    """Offer keys logged more than once: total rows and distinct versions
    (1 when the extra rows are exact repeats)."""
    versions = attempts.groupBy(*KEY, *TIMES).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") > 1)
    )
