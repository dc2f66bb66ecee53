"""Conformed dimensions: calendar, time of day, customer and geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.functions import date_id, plain_key, slug
from courierlake.operators.broadcasting import broadcast_if_small


def dim_date_between(spark, start_col_df: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """One row per calendar day from the earliest to the latest UTC date of
    ``ts_col``, with ISO weekday and week. The range comes from one
    min/max aggregate; the days are generated by ``sequence``."""
    bounds = start_col_df.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    iso_dow = ((F.dayofweek(d) + 5) % 7 + 1)
    # ISO year: the year of the Thursday of the date's ISO week.
    thursday = F.date_add(d, (4 - iso_dow))
    return days.select(
        date_id(d).alias("date_id"),
        d,
        iso_dow.cast("int").alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.year(thursday).cast("int").alias("iso_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def dim_time(spark) -> DataFrame:
    """One row per second of the day: hhmmss key, hour, minute, second and
    a part of day (four six-hour parts)."""
    s = spark.range(86_400).select(F.col("id").cast("int").alias("s"))
    h, m, sec = (F.col("s") / 3600).cast("int"), ((F.col("s") % 3600) / 60).cast("int"), (F.col("s") % 60).cast("int")
    part = F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon").otherwise("evening")
    return s.select(
        (h * 10_000 + m * 100 + sec).alias("time_id"),
        h.alias("hour"),
        m.alias("minute"),
        sec.alias("second"),
        part.alias("part_of_day"),
    )


def dim_customer(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer dimension: sign-up, first order and order count from the
    export, normalised acquisition channel, test flag (NULL as false)."""
    firsts = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_order_at"), F.count(F.lit(1)).alias("order_count"))
    )
    j = profiles.join(firsts, "customer_id", "left")
    return j.select(
        "customer_id",
        F.col("created_at").alias("signup_at"),
        "first_order_at",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        slug("acquisition_channel").alias("acquisition_channel"),
        "acquisition_campaign",
        F.coalesce("is_test_user", F.lit(False)).alias("is_test_user"),
    )


def dim_geo_area(spellings: DataFrame) -> DataFrame:
    """One row per geographic area with its city, region, centre and the
    number of spellings mapped to it."""
    return spellings.groupBy("geo_area_id").agg(
        F.first("neighborhood_canonical").alias("neighborhood_canonical"),
        F.first("city").alias("city"),
        F.first("region").alias("region"),
        F.first("center_lat").alias("center_lat"),
        F.first("center_lon").alias("center_lon"),
        F.count(F.lit(1)).alias("spellings"),
    )


def canonicalize_neighborhoods(cleaned_sheet: DataFrame, spellings: DataFrame) -> DataFrame:
    """Each sheet row with the area its spelling key maps to (the spelling
    table is a list of a few dozen rows: broadcast after a size check)."""
    sp = broadcast_if_small(
        spellings.select(
            F.col("spelling").alias("spelling_key"),
            "geo_area_id",
            F.col("neighborhood_canonical").alias("area_name"),
            "city",
            "region",
        )
    )
    j = cleaned_sheet.withColumnRenamed("neighborhood_canonical", "spelling_key").join(sp, "spelling_key", "left")
    return j.select(
        "source_file",
        "source_row_number",
        "vendor_id",
        "spelling_key",
        "geo_area_id",
        "area_name",
        "city",
        "region",
        F.col("geo_area_id").isNotNull().alias("is_mapped"),
    )


def spelling_suggestions(places: list[DataFrame], spellings: DataFrame, max_distance: int = 2) -> DataFrame:
    """Spellings (the only column of each of ``places``) that the area table
    lacks, with the rows that use them and the edit distance to the nearest
    known spelling. An area is proposed when that distance is at most
    ``max_distance`` and all spellings at it belong to one area.

    Rows are counted by spelling first. The known spellings enter the plan as one
    array from a scalar subquery, so each unknown one meets them all in place,
    without a join."""
    texts = places[0].toDF("_text")
    for more in places[1:]:
        texts = texts.unionByName(more.toDF("_text"))
    used = texts.groupBy(plain_key("_text").alias("spelling_key")).agg(F.count(F.lit(1)).alias("uses"))
    known = spellings.select("spelling", "geo_area_id", "neighborhood_canonical")
    unknown = used.filter("spelling_key != ''").join(known, F.col("spelling_key") == F.col("spelling"), "left_anti")
    every = known.agg(F.collect_list(F.struct("spelling", "geo_area_id", "neighborhood_canonical"))).scalar()
    measured = F.transform(
        "_known",
        lambda k: F.struct(
            F.levenshtein("spelling_key", k["spelling"]).alias("d"),
            k["geo_area_id"].alias("geo_area_id"),
            k["neighborhood_canonical"].alias("neighborhood_canonical"),
        ),
    )
    nearest = F.array_min("_near")["d"]
    areas = F.array_distinct(F.transform(F.filter("_near", lambda x: x["d"] == F.col("edit_distance")), lambda x: x["geo_area_id"]))
    clear = (F.col("edit_distance") <= max_distance) & (F.size(areas) == 1)
    return (
        unknown.withColumn("_known", every)
        .withColumn("_near", measured)
        .withColumn("edit_distance", nearest)
        .select(
            "spelling_key",
            "uses",
            "edit_distance",
            *[F.when(clear, F.array_min("_near")[c]).alias(c) for c in ("geo_area_id", "neighborhood_canonical")],
        )
    )


def vendor_location_quality(locations: DataFrame, vendor_current: DataFrame, spellings: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Each pinned vendor location checked against the centre of the area
    its current sheet neighbourhood maps to: MISSING (no coordinates),
    UNMAPPED_AREA (no known area), FAR_FROM_AREA (more than ``max_km``
    away) or OK, with the distance in km. The area table is a fixed list of
    a few dozen rows, broadcast after a size check."""
    from courierlake.functions import haversine_m

    centres = spellings.groupBy("spelling").agg(
        F.first("center_lat").alias("_clat"), F.first("center_lon").alias("_clon"), F.first("neighborhood_canonical").alias("area")
    )
    v = vendor_current.select("vendor_id", F.col("neighborhood_canonical").alias("spelling"))
    j = locations.join(v, "vendor_id", "left").join(broadcast_if_small(centres), "spelling", "left")
    km = haversine_m("latitude", "longitude", "_clat", "_clon") / 1000.0
    status = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "MISSING")
        .when(F.col("_clat").isNull(), "UNMAPPED_AREA")
        .when(km > max_km, "FAR_FROM_AREA")
        .otherwise("OK")
    )
    return j.select("vendor_id", "location_source", "area", km.alias("distance_km"), status.alias("location_status"))
