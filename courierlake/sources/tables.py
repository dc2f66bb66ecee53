"""Landed Parquet tables, one file or folder per table, read with the
declared schema so a drifting writer can never change column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlake.schemas import RAW_TABLES
from courierlake.session import pin_utc


class Tables:
    """Access to the raw tables of one landing folder.

    ``Tables(spark, path).gps_pings_raw`` reads ``<path>/gps_pings_raw.parquet``
    with its declared schema. Reading is lazy; Catalyst prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = RAW_TABLES[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
