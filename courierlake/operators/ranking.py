"""Row numbers within groups without putting a group in one task.

``row_number() over (partition by k order by o)`` sends every row of a
group to one task; a group of retried copies, one acquisition channel or
one file can hold a third of all rows. Here the rows are range-partitioned
on (group, order) into a fixed number of partitions, sorted inside each
partition and tagged with ``monotonically_increasing_id`` (increasing in
sorted order inside a partition). A small table of (group, partition)
blocks gives each block's row count and first id, a window over that table
gives the rows of the same group in earlier partitions, and each row's
number is the offset plus its position in its block. A hot group simply
spans many partitions.

The tagged rows are written once (Parquet under the shared folder) and
read back for both the block table and the numbering: a range shuffle
planned twice samples its bounds twice, so the two reads could disagree on
which partition a row is in. Rows that tie on the order get distinct
numbers in an unspecified order, exactly as with ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.sources.sinks import written


def group_row_number(df: DataFrame, keys, order, out: str = "row_number", size: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in its group of ``keys``
    ordered by ``order`` (Columns with their sort direction), and optionally
    ``size`` = rows in the group. NULL keys form their own group."""
    spark = df.sparkSession
    keys = list(keys)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + list(order)
    sorted_rows = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"_rk_pid": F.spark_partition_id(), "_rk_rid": F.monotonically_increasing_id()})
    )
    sorted_rows = written(sorted_rows, "ranking")
    names = {k: f"_rk_key{i}" for i, k in enumerate(keys)}
    blocks = sorted_rows.groupBy(*[F.col(k).alias(v) for k, v in names.items()], F.col("_rk_pid").alias("_rk_block")).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_rid").alias("_rk_first")
    )
    group = Window.partitionBy(*names.values())
    earlier = group.orderBy("_rk_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"_rk_before": F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)), "_rk_size": F.sum("_rk_n").over(group)})
    # A row that is alone in its group is its first and needs no partner here.
    blocks = blocks.filter("_rk_size > 1").drop("_rk_n")
    same = F.col("_rk_pid") == F.col("_rk_block")
    for k, v in names.items():
        same &= F.col(k).eqNullSafe(F.col(v))
    place = F.col("_rk_before") + F.col("_rk_rid") - F.col("_rk_first") + 1
    added = {out: F.coalesce(place, F.lit(1)).cast("bigint")}
    if size:
        added[size] = F.coalesce("_rk_size", F.lit(1)).cast("bigint")
    ranked = sorted_rows.join(blocks, same, "left").withColumns(added)
    return ranked.drop(*names.values(), "_rk_pid", "_rk_rid", "_rk_block", "_rk_first", "_rk_before", "_rk_size")
