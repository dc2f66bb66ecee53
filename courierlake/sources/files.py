"""Readers for the files the platform lands: hourly GPS JSON batches, the
weekly settlement CSV drops, vendor-sheet CSV exports and the daily order
export. Every reader declares its schema (dirty fields as text) and fills
the lineage columns ``source_file``, ``source_row_number`` and
``ingested_at``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courierlake.schemas import ORDER_SNAPSHOT, VENDOR_SHEET
from courierlake.session import pin_utc

GPS_JSON_FIELDS = ["driver_id", "ping_ts", "latitude", "longitude", "battery_level"]
SETTLEMENT_CSV_FIELDS = [
    "settlement_date",
    "reference_id",
    "transaction_id",
    "transaction_type",
    "currency",
    "amount_gross",
    "processor_fee",
    "amount_net",
    "original_reference",
]
VENDOR_CSV_FIELDS = [
    "vendor_id",
    "vendor_name",
    "cuisine_type",
    "commission_rate",
    "neighborhood",
    "updated_at",
]


def _text_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def with_line_numbers(df: DataFrame, out: str = "source_row_number") -> DataFrame:
    """Number the rows of each landed file 1, 2, ... in file order.

    Text readers expose no line number, so this derives it without putting a
    whole file in one task: rows are tagged with
    ``monotonically_increasing_id`` (increasing within a split), each split is
    counted, the counts of earlier splits of the same file are summed over the
    small per-split table, and the offset is joined back. ``df`` must carry
    ``_file`` and ``_block`` (``_metadata.file_path`` and
    ``_metadata.file_block_start``)."""
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(splits, ["_file", "_block"])
        .withColumn(out, (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .drop("_rid", "_n", "_first", "_before")
    )


def _lineage(df: DataFrame, ingested_at) -> DataFrame:
    if ingested_at is None:
        loaded: Column = F.col("_metadata.file_modification_time")
    elif isinstance(ingested_at, (dt.datetime, str)):
        loaded = F.lit(ingested_at).cast("timestamp")
    else:
        loaded = ingested_at
    df = df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        loaded.alias("ingested_at"),
    )
    return with_line_numbers(df).drop("_file", "_block")


def read_gps_json(spark: SparkSession, path: str, ingested_at=None) -> DataFrame:
    """Hourly JSON-lines ping batches. Values are kept as text whatever JSON
    type the phone sent; ``driver_id`` is typed leniently (junk gives NULL).
    ``ingested_at`` defaults to each file's modification time."""
    pin_utc(spark)
    raw = spark.read.schema(_text_schema(GPS_JSON_FIELDS)).json(path)
    df = _lineage(raw, ingested_at)
    return df.select(
        F.col("driver_id").try_cast("bigint").alias("driver_id"),
        "ping_ts",
        "latitude",
        "longitude",
        "battery_level",
        "source_file",
        "source_row_number",
        "ingested_at",
    )


def read_settlement_csv(
    spark: SparkSession, path: str, ingested_at=None, glob: str | None = None
) -> DataFrame:
    """Weekly settlement drops, every file under ``path`` whatever its name
    (file names change style from week to week). All columns are text."""
    pin_utc(spark)
    reader = (
        spark.read.schema(_text_schema(SETTLEMENT_CSV_FIELDS))
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = _lineage(reader.csv(path), ingested_at)
    return df.select(*SETTLEMENT_CSV_FIELDS, "source_file", "source_row_number", "ingested_at")


def read_vendor_sheet_csv(spark: SparkSession, path: str, ingested_at=None) -> DataFrame:
    """One CSV export of the onboarding sheet per sync."""
    pin_utc(spark)
    raw = (
        spark.read.schema(_text_schema(VENDOR_CSV_FIELDS))
        .option("header", True)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    df = _lineage(raw, ingested_at)
    return df.select(
        F.col("vendor_id").try_cast("bigint").alias("vendor_id"),
        "vendor_name",
        "cuisine_type",
        "commission_rate",
        "neighborhood",
        F.col("updated_at").try_cast("timestamp").alias("updated_at"),
        "source_file",
        "source_row_number",
        "ingested_at",
    ).select([f.name for f in VENDOR_SHEET.fields])


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """The daily 02:00 UTC export of the orders table (Parquet)."""
    pin_utc(spark)
    return spark.read.schema(ORDER_SNAPSHOT).parquet(path)
