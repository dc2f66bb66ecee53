"""GPS pings: typing, retry deduplication, rejects and per-driver presence.

Pings are the largest input (one every 30 s per online driver, retried up
to 50 times, some a few days late). Every operator here is a narrow
projection or a single keyed shuffle; none collects a driver's history into
one task, because one looping phone can produce a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import (
    haversine_m,
    iso_instant,
    md5_id,
    try_decimal,
    ts_text,
)
from courierlake.operators.components import connected_groups
from courierlake.operators.ranking import group_row_number
from courierlake.schemas import BATTERY
from courierlake.sources.sinks import written

FINGERPRINT = ["driver_id", "ping_ts", "latitude_5", "longitude_5"]
LINEAGE = ["source_file", "source_row_number", "ingested_at"]
TEXT_FIELDS = ["ping_ts", "latitude", "longitude"]
PING_COLUMNS = [
    "ping_id",
    "driver_id",
    "ping_ts",
    "latitude",
    "longitude",
    "battery_level",
    "event_date",
    *LINEAGE,
]
# The ping fact as it is written, partitioned by event_date.
PING_FACT = (
    "ping_id string, driver_id bigint, ping_ts timestamp, latitude decimal(18,15), "
    "longitude decimal(18,15), battery_level decimal(9,4), source_file string, "
    "source_row_number bigint, ingested_at timestamp, event_date date"
)
AVAILABILITY = "hour_ts timestamp, driver_id bigint, ping_count bigint, first_ping_ts timestamp, last_ping_ts timestamp"


def type_pings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw ping (no row dropped): strict ISO-8601 time, decimal
    coordinates, empty battery as NULL, UTC ``event_date`` and the rounded
    fingerprint coordinates. Columns named in ``keep`` stay beside them."""
    ts = iso_instant("ping_ts")
    lat = try_decimal("latitude", 18, 15)
    lon = try_decimal("longitude", 18, 15)
    return raw.select(
        "driver_id",
        ts.alias("ping_ts"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.nullif(F.col("battery_level"), F.lit("")).try_cast(BATTERY).alias("battery_level"),
        F.to_date(ts).alias("event_date"),
        F.round(lat, 5).cast("decimal(18,5)").alias("latitude_5"),
        F.round(lon, 5).cast("decimal(18,5)").alias("longitude_5"),
        *LINEAGE,
        *keep,
    )


def clean_pings(raw: DataFrame) -> DataFrame:
    """Typed pings with a readable time; NULL drivers and odd coordinates
    stay."""
    return type_pings(raw).filter(F.col("ping_ts").isNotNull())


def copy_window() -> Window:
    """Copies of one fingerprint, earliest load first (ingested_at, then
    source_file, then source_row_number; NULLs last)."""
    return Window.partitionBy(*FINGERPRINT).orderBy(
        F.col("ingested_at").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("source_row_number").asc_nulls_last(),
    )


def ping_id() -> Column:
    return md5_id("driver_id", ts_text("ping_ts"), "latitude_5", "longitude_5")


def written_ping_id() -> dict[str, Column]:
    """``ping_id`` from the columns of the ping fact, for writers that compute it
    last: it is a hash, as long as the rest of a compressed row."""
    rounded = [F.round(c, 5).cast("decimal(18,5)") for c in ("latitude", "longitude")]
    return {"ping_id": md5_id("driver_id", ts_text("ping_ts"), *rounded)}


def dedup_pings(cleaned: DataFrame, keep_fingerprint: bool = False) -> DataFrame:
    """One row per fingerprint (driver, time, coordinates rounded to 5
    places, NULLs equal): the first copy loaded, with its unrounded values.

    Planned as a ``row_number() = 1`` window, which Spark turns into a
    partial per-partition top-1 before the shuffle on the fingerprint, so
    retried copies are thinned map-side."""
    ranked = cleaned.withColumn("_rank", F.row_number().over(copy_window()))
    kept = ranked.filter(F.col("_rank") == 1).withColumn("ping_id", ping_id())
    cols = PING_COLUMNS + (["latitude_5", "longitude_5"] if keep_fingerprint else [])
    return kept.select(*cols)


def duplicate_audit(cleaned: DataFrame) -> DataFrame:
    """Every typed ping with its copy rank, the number of copies and the
    duplicate flag; rows with the flag false are exactly the deduplicated
    pings. Copies are numbered with a distributed sort, so even a ping
    retried millions of times is spread over many tasks."""
    order = [
        F.col("ingested_at").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("source_row_number").asc_nulls_last(),
    ]
    needed = cleaned.select(*FINGERPRINT, *LINEAGE, "event_date")
    ranked = group_row_number(needed, FINGERPRINT, order, out="copy_rank", size="copies")
    return ranked.select(
        "source_file",
        "source_row_number",
        "driver_id",
        "ping_ts",
        "event_date",
        "copy_rank",
        "copies",
        (F.col("copy_rank") > 1).alias("is_duplicate_flag"),
    )


def type_with_rejects(raw: DataFrame) -> DataFrame:
    """Typed pings with the reason for which a ping is rejected (NULL for good
    ones) and, for those, the fields as they came (``*_text``). The first reason
    that applies: NULL_TIME, BAD_TIME, BAD_COORDINATE, NULL_COORDINATE,
    NULL_DRIVER. Only the first two make the load drop the row."""
    texts = {f"{c}_text": F.col(c) for c in TEXT_FIELDS}
    typed = type_pings(raw.withColumns(texts), keep=tuple(texts))
    missing, bad = [], []
    for c, most in (("latitude", 90), ("longitude", 180)):
        empty = F.nullif(f"{c}_text", F.lit("")).isNull()
        missing.append(empty)
        bad.append(~empty & (F.col(c).isNull() | (F.abs(c) > most)))
    reason = (
        F.when(F.col("ping_ts_text").isNull(), "NULL_TIME")
        .when(F.col("ping_ts").isNull(), "BAD_TIME")
        .when(bad[0] | bad[1], "BAD_COORDINATE")
        .when(missing[0] | missing[1], "NULL_COORDINATE")
        .when(F.col("driver_id").isNull(), "NULL_DRIVER")
    )
    judged = typed.withColumn("reason", reason)
    return judged.withColumns({t: F.when(F.col("reason").isNotNull(), F.col(t)) for t in texts})


def ping_rejects(typed: DataFrame) -> DataFrame:
    """The rejected pings of :func:`type_with_rejects`, as they came."""
    came = [F.col(f"{c}_text").alias(c) for c in TEXT_FIELDS]
    return typed.filter(F.col("reason").isNotNull()).select(*LINEAGE, "driver_id", *came, "reason")


def availability_hourly(pings: DataFrame) -> DataFrame:
    """Presence per UTC hour and driver: ping count, first and last ping.
    NULL drivers form their own group; late pings count in the hour of
    their ``ping_ts``."""
    return (
        pings.groupBy(F.date_trunc("hour", "ping_ts").alias("hour_ts"), "driver_id")
        .agg(
            F.count(F.lit(1)).alias("ping_count"),
            F.min("ping_ts").alias("first_ping_ts"),
            F.max("ping_ts").alias("last_ping_ts"),
        )
        .withColumn("is_active_in_hour", F.col("ping_count") >= 1)
    )


def active_minutes(pings: DataFrame, seconds_per_ping: float = 30.0) -> DataFrame:
    """Online minutes per driver and day, one ping standing for 30 s."""
    return (
        pings.groupBy("driver_id", "event_date")
        .agg(F.count(F.lit(1)).alias("pings"))
        .withColumn("active_minutes", F.col("pings") * F.lit(seconds_per_ping / 60.0))
    )


def distance_travelled(pings: DataFrame) -> DataFrame:
    """Daily path length per driver: the sum of haversine steps between
    consecutive pings (by time, latitude, longitude). Steps with a NULL
    coordinate add nothing, and days are separate.

    The day is split into minutes so no task holds a whole driver-day (a
    phone flooding the log would otherwise make one huge window): steps
    inside a minute come from a window over (driver, day, minute), and the
    step into each minute pairs its first ping with the last ping of the
    previous non-empty minute, from a window over at most 1,440 per-minute
    summaries per driver-day."""
    order = [F.col("ping_ts"), F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()]
    day = ["driver_id", "event_date"]
    p = pings.filter(F.col("driver_id").isNotNull()).select(
        *day, F.date_trunc("minute", "ping_ts").alias("_minute"), "ping_ts", "latitude", "longitude"
    )
    w = Window.partitionBy(*day, "_minute").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = p.select(
        *day,
        "_minute",
        haversine_m(F.lag("latitude").over(w), F.lag("longitude").over(w), "latitude", "longitude").alias("_step"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_pings"),
        F.first("latitude").over(whole).alias("_lat1"),
        F.first("longitude").over(whole).alias("_lon1"),
        F.last("latitude").over(whole).alias("_lat2"),
        F.last("longitude").over(whole).alias("_lon2"),
    )
    minutes = x.filter(F.col("_rn") == 1)
    bridge_w = Window.partitionBy(*day).orderBy("_minute")
    bridges = minutes.select(
        *day,
        haversine_m(F.lag("_lat2").over(bridge_w), F.lag("_lon2").over(bridge_w), "_lat1", "_lon1").alias("_step"),
        F.col("_pings"),
    )
    inner = x.select(*day, "_step", F.lit(0).cast("bigint").alias("_pings"))
    return (
        inner.unionByName(bridges)
        .groupBy(*day)
        .agg(F.sum("_pings").cast("bigint").alias("pings"), F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_meters"))
    )


def late_pings(pings: DataFrame) -> DataFrame:
    """Per event date: deduplicated pings and those loaded on a later UTC
    date than the one they were recorded on."""
    late = F.to_date("ingested_at") > F.col("event_date")
    return (
        pings.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("pings"), F.count_if(late).alias("late_pings"))
        .withColumn("late_share", F.col("late_pings") / F.col("pings"))
    )


def in_company(pings: DataFrame, minutes: int = 10) -> DataFrame:
    """The pings that have another one of their driver less than a second away,
    and the few within a second of a bucket's edge, whose neighbours may lie
    beyond it. Buckets are ``minutes`` long, so no task holds a driver's history."""
    second, at = 1_000_000, F.unix_micros("ping_ts")
    span = minutes * 60 * second
    w = Window.partitionBy("driver_id", F.floor(at / span)).orderBy("ping_ts")
    before, after = F.unix_micros(F.lag("ping_ts").over(w)), F.unix_micros(F.lead("ping_ts").over(w))
    within = F.pmod(at, F.lit(span))
    met = (at - before < second) | (after - at < second) | (within < second) | (within >= span - second)
    return pings.withColumn("_met", met).filter("_met").drop("_met")


def near_copies(pings: DataFrame, degrees: str = "0.00001") -> DataFrame:
    """Deduplicated pings that are still copies of each other: same driver, less
    than a second apart, both coordinates at most ``degrees`` apart (NULL is equal
    to NULL only), directly or through a chain of such pings. One row per ping in
    a group of two or more; all but the first loaded are ``is_extra``.

    Pings are put into cells of one second and ``degrees`` each way. All pings of
    a cell are near copies, so only neighbouring cells are compared, and of the
    pings at one place of a cell only the earliest and latest time. Most pings have
    no other one within a second and are left out before."""
    pings = written(in_company(pings.select(*LINEAGE, "driver_id", "ping_ts", "latitude", "longitude")), "near_copies")
    cell_side = F.lit(degrees).cast("decimal(18,15)")
    cell = {c: F.floor(F.col(c) / cell_side).cast("bigint") for c in ("latitude", "longitude")}
    second = F.floor(F.unix_micros("ping_ts") / 1_000_000)
    name = F.concat_ws("|", *[F.coalesce(x.cast("string"), F.lit("-")) for x in (F.col("driver_id"), second, *cell.values())])
    placed = pings.select(*LINEAGE, "driver_id", "ping_ts", "latitude", "longitude", second.alias("_second"), name.alias("_cell"))
    spots = placed.groupBy("driver_id", "_second", "_cell", "latitude", "longitude").agg(
        F.min("ping_ts").alias("_from"), F.max("ping_ts").alias("_to")
    )
    a = spots.withColumn("_meets", F.explode(F.array(F.col("_second"), F.col("_second") + 1))).alias("a")
    b = spots.alias("b")

    def close(c: str) -> Column:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.coalesce(F.abs(x - y) <= cell_side, x.isNull() & y.isNull())

    in_time = F.when(F.col("a._second") == F.col("b._second"), F.col("a._cell") < F.col("b._cell")).otherwise(
        F.unix_micros("b._from") - F.unix_micros("a._to") < 1_000_000
    )
    same = F.col("a.driver_id").eqNullSafe(F.col("b.driver_id")) & (F.col("a._meets") == F.col("b._second"))
    links = a.join(b, same & in_time & close("latitude") & close("longitude"))
    groups = connected_groups(links.select(F.col("a._cell").alias("a"), F.col("b._cell").alias("b")))
    grouped = placed.join(groups, F.col("_cell") == F.col("node"), "left").withColumn("_group", F.coalesce("group", "_cell"))
    order = F.struct("ingested_at", "source_file", "source_row_number")
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("_first")).filter("group_size > 1")
    return grouped.join(sizes, "_group").select(
        "source_file", "source_row_number", "driver_id", "ping_ts", "group_size", (order != F.col("_first")).alias("is_extra")
    )
