"""Streaming ping jobs.

``dedup``: the ping fact written once per fingerprint. Each micro-batch is
folded by fingerprint together with the fact rows of the event dates it may
touch (partition pruning keeps that lookup to a few days) and written once:
new fingerprints join the fact, further copies of known ones are kept beside
it. Copies are summed over both when the fact is read.

``availability``: continuous hourly presence with a lateness bound. The
stream is watermarked on ``ping_ts`` (``delay``), duplicates are dropped in
the state store, and hourly (driver, hour) counts are kept in state until the
watermark has passed the hour. Then the hour is final: it is published once,
also across a restart, and never changes. Hours that can still grow are read
from the stream's state. Pings older than the watermark may be dropped;
nothing else is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import gps
from courierlake.schemas import GPS_PINGS_RAW
from courierlake.sources.sinks import path_exists, read_or_empty
from courierlake.streaming.common import batch_dir, file_stream, run_to_end

FP = gps.FINGERPRINT
# What the batches wrote, partitioned by batch, repeated and event_date.
PINGS = f"{gps.PING_FACT}, latitude_5 decimal(18,5), longitude_5 decimal(18,5), copies bigint, batch bigint, repeated boolean"


def seen_pings(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch and fingerprint with the copies in that batch. Those
    not ``repeated`` are the ping fact: every fingerprint once."""
    return read_or_empty(spark, f"{root}/pings", PINGS)


def possible_days(batch: DataFrame) -> list[int]:
    """The UTC dates that raw pings can lie on, as days since 1970: the date they
    name, or with a time zone the one before or after. Far cheaper than typing
    the pings."""
    named = F.unix_date(F.left("ping_ts", F.lit(10)).try_cast("date"))
    days = [r[0] for r in batch.select(named).distinct().collect() if r[0] is not None]
    return sorted({d + k for d in days for k in (-1, 0, 1)})


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch by fingerprint (first copy by load order, and
    the copy count; an aggregate with a map-side partial, so a fingerprint
    repeated many times never lands whole in one task). Fact rows of earlier
    batches take part without adding copies: they tell which fingerprints the
    fact holds already."""
    typed = gps.clean_pings(batch)
    payload = [c for c in typed.columns if c not in (*FP, "event_date")]
    first = F.struct(
        F.col("ingested_at").isNull(), "ingested_at", F.col("source_file").isNull(), "source_file",
        F.col("source_row_number").isNull(), "source_row_number",
    )
    known = seen_pings(spark, root).filter(
        ~F.col("repeated") & F.unix_date("event_date").isin(possible_days(batch)) & (F.col("batch") != batch_id)
    )
    both = typed.withColumn("copies", F.lit(1)).unionByName(known.select(*FP, F.lit(0).alias("copies")), allowMissingColumns=True)
    folded = both.groupBy(*FP).agg(
        F.sum("copies").alias("copies"), (F.min("copies") == 0).alias("repeated"), F.min_by(F.struct(*payload), first).alias("_p")
    )
    seen = folded.filter("copies > 0").select("*", "_p.*", F.to_date("ping_ts").alias("event_date"), gps.ping_id().alias("ping_id"))
    seen = seen.select(*gps.PING_COLUMNS, "latitude_5", "longitude_5", "copies", "repeated")
    seen.write.mode("overwrite").partitionBy("repeated", "event_date").parquet(batch_dir(f"{root}/pings", batch_id))


def run_dedup(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    stream = file_stream(spark, landing, GPS_PINGS_RAW, files_per_batch)
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: dedup_batch(spark, df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def dedup_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per fingerprint with the number of raw copies seen."""
    return seen_pings(spark, root).groupBy(*FP, "event_date").agg(F.sum("copies").alias("copies"))


def availability_stream(stream: DataFrame, delay: str = "48 hours") -> DataFrame:
    """Watermarked dedup and hourly presence over a stream of raw pings."""
    typed = gps.clean_pings(stream)
    deduped = typed.withWatermark("ping_ts", delay).dropDuplicates(FP)
    return deduped.groupBy(F.window("ping_ts", "1 hour").alias("w"), "driver_id").agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.min("ping_ts").alias("first_ping_ts"),
        F.max("ping_ts").alias("last_ping_ts"),
    ).select(F.col("w.start").alias("hour_ts"), "driver_id", "ping_count", "first_ping_ts", "last_ping_ts")


def run_availability(
    spark: SparkSession, landing: str, root: str, checkpoint: str, delay: str = "48 hours", files_per_batch: int | None = None
) -> None:
    stream = file_stream(spark, landing, GPS_PINGS_RAW, files_per_batch)

    def publish(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(batch_dir(f"{root}/hours", bid))

    q = (
        availability_stream(stream, delay)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def final_hours(spark: SparkSession, root: str) -> DataFrame:
    """Presence in hours that the delay has passed."""
    return read_or_empty(spark, f"{root}/hours", gps.AVAILABILITY).drop("batch")


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Presence so far in hours that late pings can still change, from the state
    that the stream left in its checkpoint."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], gps.AVAILABILITY)
    counts = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return counts.select(
        F.col("key.window.start").alias("hour_ts"),
        "key.driver_id",
        F.col("value.count").alias("ping_count"),
        F.col("value.min").alias("first_ping_ts"),
        F.col("value.max").alias("last_ping_ts"),
    )


def availability_table(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    """Every (hour, driver) row seen so far: final hours, then open ones."""
    return final_hours(spark, root).unionByName(open_hours(spark, checkpoint))
