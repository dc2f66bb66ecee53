"""Routes of deliveries and the speed of traffic, from the drivers' pings.

Both follow neighbouring pings of one driver. A driver's pings are never sorted
in one task: they are handled in short time buckets, and only what crosses from
one bucket into the next is carried over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import haversine_m, seconds_between
from courierlake.operators.drivers import area_centres, with_nearest_area
from courierlake.operators.intervals import MICROS_PER_MINUTE, pings_between
from courierlake.operators.quantiles import exact_percentile
from courierlake.sources.sinks import written

BUCKET_MINUTES = 10


def located(pings: DataFrame) -> DataFrame:
    """Driver, time and position of pings that have all three; (0, 0) is a phone
    without a fix."""
    lat, lon = F.col("latitude"), F.col("longitude")
    real = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))
    return pings.filter(F.col("driver_id").isNotNull() & F.coalesce(real, F.lit(False))).select(
        "driver_id", "ping_ts", "latitude", "longitude"
    )


def _point() -> Column:
    """A ping as a value that sorts by time, latitude and longitude."""
    return F.struct("ping_ts", "latitude", "longitude")


def _metres(a: Column, b: Column) -> Column:
    return haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _seconds(a: Column, b: Column) -> Column:
    return seconds_between(a["ping_ts"], b["ping_ts"])


def delivery_routes(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Each picked-up and delivered order with the pings of its driver in that
    time (a ping counts for every order it falls in): their number, the length
    of the way along them and straight from first to last (NULL under two
    pings), and the longest time without a ping.

    Steps inside a bucket come from a window over (order, bucket), those between
    buckets from a window over the order's bucket summaries."""
    times = ["picked_up_at", "delivered_at"]
    rides = orders.filter(F.col("driver_id").isNotNull() & (F.col("picked_up_at") <= F.col("delivered_at"))).select(
        "order_id", "driver_id", *times
    )
    pairs = pings_between(rides, located(pings), *times, minutes=BUCKET_MINUTES).withColumn("_at", _point())
    before = F.lag("_at").over(Window.partitionBy("order_id", "_bucket").orderBy("_at"))
    parts = (
        pairs.withColumn("_before", before)
        .groupBy("order_id", "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_pings"),
            F.sum(_metres(F.col("_before"), F.col("_at"))).alias("_metres"),
            F.max(_seconds(F.col("_before"), F.col("_at"))).alias("_gap"),
            F.min("_at").alias("_first"),
            F.max("_at").alias("_last"),
        )
    )
    earlier = F.lag("_last").over(Window.partitionBy("order_id").orderBy("_bucket"))
    routes = (
        parts.withColumn("_earlier", earlier)
        .groupBy("order_id")
        .agg(
            F.sum("_pings").alias("ping_count"),
            F.sum(F.coalesce("_metres", F.lit(0.0)) + F.coalesce(_metres(F.col("_earlier"), F.col("_first")), F.lit(0.0))).alias("_way"),
            F.max(F.greatest("_gap", _seconds(F.col("_earlier"), F.col("_first")))).alias("_gap"),
            F.min("_first").alias("_start"),
            F.max("_last").alias("_end"),
        )
    )
    several = F.col("ping_count") > 1
    ends = [seconds_between("picked_up_at", F.col("_start.ping_ts")), seconds_between(F.col("_end.ping_ts"), "delivered_at")]
    return rides.join(routes, "order_id", "left").select(
        "order_id",
        "driver_id",
        *times,
        F.coalesce("ping_count", F.lit(0)).cast("bigint").alias("ping_count"),
        F.when(several, F.col("_way")).alias("route_meters"),
        F.when(several, _metres(F.col("_start"), F.col("_end"))).alias("direct_meters"),
        F.when(F.col("_start").isNull(), seconds_between(*times)).otherwise(F.greatest("_gap", *ends)).alias("longest_gap_seconds"),
    )


def driven_steps(orders: DataFrame, pings: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Pairs of neighbouring pings (``a``, ``b``) of one driver, more than 0 and
    at most ``max_seconds`` apart, both within one delivery. A pair within
    several deliveries counts once.

    Each bucket also gets the pings of the first ``max_seconds`` after it, where
    the last ping of the bucket finds its neighbour."""
    span = BUCKET_MINUTES * MICROS_PER_MINUTE
    at = F.unix_micros("ping_ts")
    own, reached = F.floor(at / span), F.floor((at - max_seconds * 1_000_000) / span)
    buckets = F.array_distinct(F.array(own, reached))
    spread = located(pings).select("driver_id", _point().alias("a"), own.alias("_own"), F.explode(buckets).alias("_bucket"))
    following = F.lead("a").over(Window.partitionBy("driver_id", "_bucket").orderBy("a"))
    apart = _seconds(F.col("a"), F.col("b"))
    steps = spread.withColumn("b", following).filter((F.col("_own") == F.col("_bucket")) & (apart > 0) & (apart <= max_seconds))
    rides = orders.filter(F.col("driver_id").isNotNull() & (F.col("picked_up_at") <= F.col("delivered_at")))
    touched = F.sequence(*[F.floor(F.unix_micros(c) / span) for c in ("picked_up_at", "delivered_at")])
    rides = rides.select("driver_id", "picked_up_at", "delivered_at", F.explode(touched).alias("_bucket"))
    within = (F.col("picked_up_at") <= F.col("a.ping_ts")) & (F.col("b.ping_ts") <= F.col("delivered_at"))
    same = [steps[c] == rides[c] for c in ("driver_id", "_bucket")]
    return steps.join(rides, [*same, within], "left_semi").select("driver_id", "a", "b")


def traffic_speed_hourly(orders: DataFrame, pings: DataFrame, spellings: DataFrame) -> DataFrame:
    """Median speed of deliveries per UTC hour and area (of each step's first
    ping, by nearest centre), beside the usual one: the median of all steps in
    that area at that hour of the day. The steps are written first, since the
    counts and both medians read them."""
    steps = driven_steps(orders, pings)
    speed = _metres(F.col("a"), F.col("b")) / _seconds(F.col("a"), F.col("b")) * 3.6
    position = F.struct(F.col("a.latitude").cast("double").alias("lat"), F.col("a.longitude").cast("double").alias("lon"))
    driven = with_nearest_area(steps.withColumn("pos", position), area_centres(spellings)).select(
        F.date_trunc("hour", "a.ping_ts").alias("hour_ts"), "neighborhood_canonical", "driver_id", speed.alias("speed")
    )
    driven = written(driven, "driven_steps").withColumn("_hour", F.hour("hour_ts"))
    key = ["hour_ts", "neighborhood_canonical"]
    counts = driven.groupBy(*key).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("driver_id").alias("drivers"), F.first("_hour").alias("_hour")
    )
    now = exact_percentile(driven, key, "speed", 0.5).withColumnRenamed("percentile", "speed_kmh")
    usual = exact_percentile(driven, ["neighborhood_canonical", "_hour"], "speed", 0.5).withColumnRenamed("percentile", "usual_speed_kmh")
    return (
        counts.join(now, key)
        .join(usual, ["neighborhood_canonical", "_hour"])
        .select(*key, "steps", "drivers", "speed_kmh", "usual_speed_kmh")
    )
