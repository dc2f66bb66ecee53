"""Interval join of events ("anchors") to a driver's pings in the half-open
window ``[start, start + minutes)``.

Joining on the driver alone would pair every order of a driver with every
ping of that driver (2,880 a day). Instead each ping gets the time bucket
``floor(epoch / bucket)`` and each anchor is exploded to the (at most two)
buckets its window touches; the equi-join on (driver, bucket) is a plain
shuffle join and the exact range is a filter after it. With the bucket as
wide as the window every matching pair is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def pings_in_window(
    anchors: DataFrame,
    pings: DataFrame,
    start: str,
    minutes: int = 10,
    driver: str = "driver_id",
    ping_cols=("ping_ts", "latitude", "longitude"),
) -> DataFrame:
    """Inner join of each anchor to its driver's pings with
    ``start <= ping_ts < start + minutes``. Anchors without driver or start
    produce no pair; aggregate the pairs and left-join back to keep them."""
    span = minutes * MICROS_PER_MINUTE
    s = F.unix_micros(F.col(start))
    buckets = F.sequence(F.floor(s / span), F.floor((s + (span - 1)) / span))
    a = anchors.filter(F.col(driver).isNotNull() & F.col(start).isNotNull()).withColumn(
        "_bucket", F.explode(buckets)
    )
    p = pings.filter(F.col(driver).isNotNull()).select(
        F.col(driver),
        *ping_cols,
        F.floor(F.unix_micros("ping_ts") / span).alias("_bucket"),
    )
    end: Column = F.col(start) + F.make_dt_interval(mins=F.lit(minutes))
    return (
        a.join(p, [driver, "_bucket"])
        .filter((F.col("ping_ts") >= F.col(start)) & (F.col("ping_ts") < end))
        .drop("_bucket")
    )


def first_ping_key() -> Column:
    """Order that makes the first ping of a window the minimum: time, then
    latitude, then longitude ascending, NULL coordinates last."""
    return F.struct(
        F.col("ping_ts"),
        F.col("latitude").isNull(),
        F.col("latitude"),
        F.col("longitude").isNull(),
        F.col("longitude"),
    )


def last_ping_key() -> Column:
    """Order that makes the last ping of a window the maximum: latest time,
    and among pings at that time the same tie rule as for the first ping
    (latitude, then longitude ascending, NULLs last)."""
    return F.struct(
        F.col("ping_ts"),
        F.col("latitude").isNotNull(),
        -F.col("latitude"),
        F.col("longitude").isNotNull(),
        -F.col("longitude"),
    )


def window_endpoints(pairs: DataFrame, keys) -> DataFrame:
    """Per anchor: ping count, first and last ping time and the coordinates
    of the first and last ping."""
    point = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.min("ping_ts").alias("first_ping_ts"),
        F.max("ping_ts").alias("last_ping_ts"),
        F.min_by(point, first_ping_key()).alias("_first"),
        F.max_by(point, last_ping_key()).alias("_last"),
    )


def pings_between(intervals: DataFrame, pings: DataFrame, start: str, end: str, minutes: int = 10) -> DataFrame:
    """Inner join of intervals of any length to their driver's pings with
    ``start <= ping_ts <= end``. The join key is (driver_id, ``_bucket``): each
    interval is exploded to the buckets of ``minutes`` it touches, each ping
    lies in one, so a pair comes out once. ``_bucket`` stays in the result for
    work that should not gather a whole interval in one task. ``pings`` must
    not share columns with ``intervals`` except driver_id."""
    span = minutes * MICROS_PER_MINUTE
    first, last = (F.floor(F.unix_micros(F.col(c)) / span) for c in (start, end))
    valid = F.col("driver_id").isNotNull() & (F.col(start) <= F.col(end))
    a = intervals.filter(valid).withColumn("_bucket", F.explode(F.sequence(first, last)))
    p = pings.filter(F.col("driver_id").isNotNull()).withColumn("_bucket", F.floor(F.unix_micros("ping_ts") / span))
    return a.join(p, ["driver_id", "_bucket"]).filter(F.col("ping_ts").between(F.col(start), F.col(end)))
