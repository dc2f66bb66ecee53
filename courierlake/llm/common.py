"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.session import ensure_checkpoint_dir, shared_dir

# Words are runs of anything but space and the ASCII control blanks \t..\r.
BLANKS = r"[\x20\x09-\x0D]+"


# Neighbouring whole numbers that are numbered by one task.
ORDER_RANGE = 64


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words_of(text: Column) -> Column:
    """Array of the words of ``text`` (NULL: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither repeat the work nor depend on a lost executor. For
    narrow tables (ids, hashes, counts); Spark removes the files when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back; for wide
    tables, which Parquet stores smaller than a checkpoint. The files stay
    until the folder is cleared."""
    path = f"{shared_dir(df.sparkSession)}/courierlake/{what}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, group: str, order: str | None, ties: list[str], out: str) -> DataFrame:
    """Adds ``out``: 0, 1, ... within ``group`` by rising ``order`` (a number), then in any
    fixed order. A group can hold very many rows, so it is split by ``order``
    and a hash of ``ties``; the parts are numbered on their own, and each
    starts where those before it end."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *([order] if order else []), "_part"]
    split = df.withColumn("_part", F.pmod(F.xxhash64(*ties), F.lit(parts)))
    before = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda window: F.coalesce(F.sum("_n").over(window), F.lit(0))
    begins = split.groupBy(*keys).agg(F.count("*").alias("_n"))
    if order:
        # Many different values: ranges of them are summed first.
        begins = begins.withColumn("_range", F.floor(F.col(order) / ORDER_RANGE))
        ranges = begins.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
        ranges = ranges.select(group, "_range", sum_before(before(group).orderBy("_range")).alias("_base"))
        inside = sum_before(before(group, "_range").orderBy(*keys[1:]))
        begins = begins.withColumn("_inside", inside).join(ranges, [group, "_range"])
        begins = begins.select(*keys, (F.col("_base") + F.col("_inside")).alias("_begin"))
    else:
        begins = begins.select(*keys, sum_before(before(group).orderBy("_part")).alias("_begin"))
    return (
        split.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*ties)))
        .join(begins, keys)
        .withColumn(out, F.col("_begin") + F.col("_nth") - 1)
        .drop("_part", "_nth", "_begin")
    )
