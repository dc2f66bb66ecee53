"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courierlake.session import pin_utc


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream of the files landing under ``landing`` (oldest first), read
    with a declared schema."""
    pin_utc(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(landing)


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has consumed what has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_dir(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on a retried batch
    replaces the earlier attempt instead of adding to it."""
    return f"{root}/batch={batch_id:010d}"
