"""Writers for facts, dimensions and marts.

Tables are Parquet folders. A table counts as published once Spark's commit
protocol has written its ``_SUCCESS`` marker, so a failed job never exposes
a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from courierlake.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it is missing."""
    fs, hpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under ``parent`` for intermediate tables, removed with them at
    the end. Nothing that is read later may depend on it."""
    path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, made = _fs(spark, path)
        fs.delete(made, True)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, read with its declared schema; no rows when it was
    never written, or when its first write stopped half-way."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back, for
    intermediate results with several readers, which would each compute it again."""
    path = f"{shared_dir(df.sparkSession)}/courierlake/{what}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _rebalanced(df: DataFrame, partition_by, derived: dict[str, Column] | None) -> DataFrame:
    """Shuffle rows by the partition columns with the ``rebalance`` hint:
    adaptive execution packs small partitions together and splits large
    ones into advisory-size pieces, so each partition folder gets a few
    well-sized files instead of one small file per task. Columns in ``derived``
    are computed from the others after the shuffle, which need not move them."""
    if not derived:
        return df.hint("rebalance", *partition_by)
    return df.drop(*derived).hint("rebalance", *partition_by).withColumns(derived).select(*df.columns)


def publish_table(
    df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", derived: dict[str, Column] | None = None
) -> None:
    """Write ``df`` as a Parquet table (optionally partitioned). The whole
    table is replaced, whatever the session's overwrite mode: a dynamic
    overwrite would leave no ``_SUCCESS`` marker."""
    if partition_by:
        writer = _rebalanced(df, partition_by, derived).write.mode(mode).option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by, derived: dict[str, Column] | None = None, rebalance: bool = True
) -> None:
    """Replace only the partitions present in ``df``; every other partition
    folder is left as it is (dynamic partition overwrite). A table that is read
    from files partitioned alike needs no ``rebalance``."""
    (
        (_rebalanced(df, partition_by, derived) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
