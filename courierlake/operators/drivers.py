"""Driver behaviour: ghosting after acceptance, weekly scorecards, the
driver dimension and local supply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import haversine_m, plain_key, week_start
from courierlake.operators.broadcasting import broadcast_if_small
from courierlake.operators.intervals import pings_in_window, window_endpoints
from courierlake.sources.sinks import written

GHOSTING_COLUMNS = [
    "order_id",
    "driver_id",
    "accepted_ts",
    "ping_count",
    "first_ping_ts",
    "last_ping_ts",
    "movement_meters",
    "ghosting_status",
    "is_ghosting_candidate",
]


def accepted_orders(orders: DataFrame, events: DataFrame, include_unaccepted: bool = False) -> DataFrame:
    """Orders with a driver and at least one ``ACCEPTED`` event;
    ``accepted_ts`` is the earliest non-NULL acceptance time (NULL when all
    are NULL). With ``include_unaccepted`` every order with a driver is
    kept, those never accepted with a NULL time."""
    acc = (
        events.filter(F.col("status") == "ACCEPTED")
        .groupBy("order_id")
        .agg(F.min("status_ts").alias("accepted_ts"))
    )
    base = orders.filter(F.col("driver_id").isNotNull()).select("order_id", "driver_id", "vendor_id")
    return base.join(acc, "order_id", "left" if include_unaccepted else "inner")


def ghosting_windows(
    orders: DataFrame, events: DataFrame, pings: DataFrame, window_minutes: int = 10, include_unaccepted: bool = False
) -> DataFrame:
    """Accepted orders with the pings of their driver in the window after
    acceptance summarised: count, first and last time and endpoints."""
    base = accepted_orders(orders, events, include_unaccepted)
    pairs = pings_in_window(
        base.select("order_id", "driver_id", "accepted_ts"), pings, "accepted_ts", window_minutes
    )
    stats = window_endpoints(pairs, ["order_id"])
    return base.join(stats, "order_id", "left").withColumn(
        "ping_count", F.coalesce(F.col("ping_count"), F.lit(0)).cast("bigint")
    )


def driver_ghosting(
    orders: DataFrame,
    events: DataFrame,
    pings: DataFrame,
    window_minutes: int = 10,
    threshold_m: float = 50.0,
    include_unaccepted: bool = False,
) -> DataFrame:
    """One row per accepted order: did the driver move more than
    ``threshold_m`` (first-to-last displacement, haversine) in the
    ``window_minutes`` after acceptance? ``include_unaccepted`` adds the
    orders with a driver but no acceptance event, as NO_ACCEPTED_EVENT."""
    w = ghosting_windows(orders, events, pings, window_minutes, include_unaccepted)
    dist = haversine_m(F.col("_first.lat"), F.col("_first.lon"), F.col("_last.lat"), F.col("_last.lon"))
    movement = F.when(F.col("ping_count") <= 1, F.lit(0.0)).otherwise(dist)
    w = w.withColumn("movement_meters", movement)
    status = (
        F.when(F.col("accepted_ts").isNull(), "NO_ACCEPTED_EVENT")
        .when(F.col("ping_count") == 0, "NO_GPS_AFTER_ACCEPTED")
        .when(F.col("ping_count") == 1, "ONLY_ONE_GPS_PING")
        .when(F.col("movement_meters") <= threshold_m, f"LOW_MOVEMENT_<={int(threshold_m)}M")
        .otherwise("MOVED")
    )
    w = w.withColumn("ghosting_status", status)
    candidate = F.when(F.col("ghosting_status") == "NO_ACCEPTED_EVENT", F.lit(None).cast("boolean")).otherwise(
        F.col("ghosting_status") != "MOVED"
    )
    return w.withColumn("is_ghosting_candidate", candidate).select(*GHOSTING_COLUMNS)


def ghosting_toward_pickup(
    orders: DataFrame,
    events: DataFrame,
    pings: DataFrame,
    vendor_locations: DataFrame,
    window_minutes: int = 10,
    threshold_m: float = 50.0,
) -> DataFrame:
    """Did the driver get closer to the restaurant after accepting? Start
    and end distances from the window's first and last ping to the vendor's
    pinned location."""
    w = ghosting_windows(orders, events, pings, window_minutes)
    loc = vendor_locations.select("vendor_id", F.col("latitude").alias("_vlat"), F.col("longitude").alias("_vlon"))
    j = w.join(loc, "vendor_id", "left")
    start = haversine_m(F.col("_first.lat"), F.col("_first.lon"), "_vlat", "_vlon")
    end = haversine_m(F.col("_last.lat"), F.col("_last.lon"), "_vlat", "_vlon")
    out = j.select(
        "order_id", "driver_id", "vendor_id", start.alias("start_distance_m"), end.alias("end_distance_m")
    ).withColumn("closed_in_meters", F.col("start_distance_m") - F.col("end_distance_m"))
    return out.withColumn("moved_toward_vendor", F.col("closed_in_meters") > threshold_m)


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right["_r_" + k])
        cond = c if cond is None else cond & c
    j = left.join(right, cond, "full")
    return j.select(
        *[F.coalesce(F.col(k), F.col("_r_" + k)).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if not c.startswith("_r_")],
    )


def behavior_weekly(availability: DataFrame, ghosting: DataFrame) -> DataFrame:
    """Weekly driver scorecard: active hours and pings from hourly presence,
    accepted and ghosted orders from the ghosting mart, outer-joined on
    driver and Monday week (NULL driver meets NULL driver)."""
    a = availability.groupBy("driver_id", week_start("hour_ts").alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("active_hours"), F.sum("ping_count").alias("total_pings")
    )
    g = ghosting.groupBy(
        F.col("driver_id").alias("_r_driver_id"), week_start("accepted_ts").alias("_r_week_start_date")
    ).agg(
        F.count("accepted_ts").alias("orders_with_accepted_event"),
        F.count_if(F.col("is_ghosting_candidate")).alias("ghosted_orders"),
    )
    j = _null_safe_full_join(a, g, ["driver_id", "week_start_date"])
    j = j.select(
        "driver_id",
        "week_start_date",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("active_hours", "total_pings", "orders_with_accepted_event", "ghosted_orders")
        ],
    )
    acc, ghosted, hours = F.col("orders_with_accepted_event"), F.col("ghosted_orders"), F.col("active_hours")
    rate = F.when(acc > 0, ghosted / acc)
    status = (
        F.when((hours >= 10) & (acc >= 5) & (ghosted * 5 >= acc), "HIGH_GHOSTING")
        .when((hours == 0) & (acc == 0), "INACTIVE")
        .otherwise("OK")
    )
    return j.withColumn("ghosting_rate", rate).withColumn("driver_week_status", status)


def roster_scorecard(
    roster: DataFrame, weekly: DataFrame, first_week: dt.date, last_week: dt.date
) -> DataFrame:
    """Scorecard over the full roster: every roster driver x every Monday
    week of the period that ends on or after onboarding, plus scorecard rows
    outside that grid. Missing weeks are INACTIVE with zero counts."""
    first = F.lit(first_week).cast("date")
    last = F.lit(last_week).cast("date")
    start = F.greatest(first, F.coalesce(week_start("onboarding_date"), first))
    weeks = F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>")
    )
    drivers = roster.select("driver_id", "onboarding_date", F.lower(F.trim("vehicle_type")).alias("vehicle_type"))
    grid = drivers.select("driver_id", F.explode(weeks).alias("week_start_date"))
    counts = ("active_hours", "orders_with_accepted_event", "ghosted_orders")
    scored = weekly.select(
        "driver_id", "week_start_date", *counts, "ghosting_rate", "driver_week_status"
    )
    idle = grid.join(scored.select("driver_id", "week_start_date"), ["driver_id", "week_start_date"], "left_anti")
    idle = idle.select(
        "driver_id",
        "week_start_date",
        *[F.lit(0).cast("bigint").alias(c) for c in counts],
        F.lit(None).cast("double").alias("ghosting_rate"),
        F.lit("INACTIVE").alias("driver_week_status"),
    )
    vehicles = drivers.select("driver_id", "vehicle_type")
    return scored.unionByName(idle).join(vehicles, "driver_id", "left").select(
        "driver_id", "week_start_date", "vehicle_type", *counts, "ghosting_rate", "driver_week_status"
    )


def home_areas(roster: DataFrame, spellings: DataFrame) -> DataFrame:
    """Roster drivers with the canonical area of their free-text home
    area (NULL when the spelling is unknown). The spelling table is a list
    of a few dozen rows, broadcast after a size check."""
    sp = broadcast_if_small(spellings.select(F.col("spelling").alias("_key"), F.col("neighborhood_canonical").alias("home_area_canonical")))
    r = roster.withColumn("_key", plain_key("home_area"))
    return r.join(sp, "_key", "left").drop("_key")


def dim_driver(roster: DataFrame, availability: DataFrame, spellings: DataFrame, as_of: dt.date, idle_days: int = 30) -> DataFrame:
    """Driver dimension: normalised vehicle, canonical home area, last
    active hour, and a churn date ``idle_days`` after the last activity when
    that is before ``as_of``."""
    last = availability.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.max("hour_ts").alias("last_active_hour")
    )
    d = home_areas(roster, spellings).join(last, "driver_id", "left")
    churn = F.date_add(F.to_date("last_active_hour"), idle_days)
    churn = F.when(churn < F.lit(as_of).cast("date"), churn)
    return d.select(
        "driver_id",
        "onboarding_date",
        F.regexp_replace(F.lower(F.trim("vehicle_type")), r"\s+", "").alias("vehicle_type"),
        "home_area_canonical",
        "last_active_hour",
        churn.alias("churn_date"),
    ).withColumn("is_active", F.col("churn_date").isNull() & F.col("last_active_hour").isNotNull())


def approx_active_drivers(pings: DataFrame, roster: DataFrame, spellings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers per hour and home area with
    HyperLogLog++ (``approx_count_distinct``): constant memory per group
    and a mergeable partial aggregate, for fast dashboards. Pings are first
    reduced to driver-hours, so a driver whose phone floods the log joins
    the roster with at most one row per hour."""
    areas = home_areas(roster, spellings).select("driver_id", F.col("home_area_canonical").alias("neighborhood_canonical"))
    driver_hours = (
        pings.filter(F.col("driver_id").isNotNull())
        .select("driver_id", F.date_trunc("hour", "ping_ts").alias("hour_ts"))
        .distinct()
    )
    return (
        driver_hours.join(areas, "driver_id", "left")
        .groupBy("hour_ts", "neighborhood_canonical")
        .agg(F.approx_count_distinct("driver_id", rsd).alias("approx_drivers"))
    )


def valid_positions(pings: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return pings.filter(
        F.col("driver_id").isNotNull() & lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    )


def last_position_per_hour(pings: DataFrame) -> DataFrame:
    """Last valid position of each driver in each UTC hour (ties: larger
    latitude, then larger longitude)."""
    p = valid_positions(pings)
    return p.groupBy(F.date_trunc("hour", "ping_ts").alias("hour_ts"), "driver_id").agg(
        F.max_by(
            F.struct(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")),
            F.struct("ping_ts", "latitude", "longitude"),
        ).alias("pos")
    )


def area_centres(spellings: DataFrame) -> DataFrame:
    """Centres of the areas, one per ``geo_area_id``."""
    return spellings.groupBy(F.col("geo_area_id").cast("bigint").alias("id")).agg(
        F.first("neighborhood_canonical").alias("name"),
        F.first("center_lat").alias("lat"),
        F.first("center_lon").alias("lon"),
    )


def with_nearest_area(positions: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds ``neighborhood_canonical``: the name of the centre nearest to
    ``pos`` by haversine distance, ties to the smaller area id. The centres
    enter the plan as one array from a scalar subquery, whatever their
    number, and positions are not shuffled."""
    every = centres.agg(F.collect_list(F.struct("id", "name", "lat", "lon"))).scalar()
    far = positions.withColumn("_centres", every)
    near = F.array_min(
        F.transform(
            "_centres",
            lambda c: F.struct(
                haversine_m(F.col("pos.lat"), F.col("pos.lon"), c["lat"], c["lon"]).alias("d"), c["id"].alias("id"), c["name"].alias("name")
            ),
        )
    )
    return far.withColumn("neighborhood_canonical", near["name"]).drop("_centres")


def supply_by_area(pings: DataFrame, spellings: DataFrame) -> DataFrame:
    """Local hourly supply: each driver-hour goes to the nearest area centre
    of its last valid ping (ties to the smaller area id); one row per hour
    and area with the distinct drivers assigned there."""
    nearest = with_nearest_area(last_position_per_hour(pings), area_centres(spellings))
    return nearest.groupBy("hour_ts", "neighborhood_canonical").agg(
        F.count_distinct("driver_id").alias("active_drivers")
    )


def cluster_zones(pings: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 20):
    """Without known centres: k-means (Spark ML, distributed) on the
    hourly last positions of drivers, then hourly supply per zone. Returns
    (zone supply, zone centres), without rows where no driver has a position.
    The positions are written first, since k-means reads them many times."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    dh = last_position_per_hour(pings).select("hour_ts", "driver_id", F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"))
    dh = written(dh, "driver_positions")
    if dh.isEmpty():
        place = "zone_id int, zone_center_lat double, zone_center_lon double"
        return tuple(pings.sparkSession.createDataFrame([], f"{first}{place}") for first in ("hour_ts timestamp, active_drivers bigint, ", ""))
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(dh)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone_id").fit(feats)
    assigned = model.transform(feats)
    spark = pings.sparkSession
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "zone_id int, zone_center_lat double, zone_center_lon double",
    )
    supply = assigned.groupBy("hour_ts", "zone_id").agg(F.count_distinct("driver_id").alias("active_drivers"))
    # One row per zone (k rows, made from the model's centres): broadcast.
    return supply.join(F.broadcast(centres), "zone_id"), centres
