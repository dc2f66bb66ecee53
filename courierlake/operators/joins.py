"""Left joins in which many rows have no key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spread(left: DataFrame, right: DataFrame, key: str, spread: str, condition: Column | None = None) -> DataFrame:
    """Left join on ``key``. Rows of ``left`` without a key match nothing, but a
    shuffle would send them all to one task; a second key made from the column
    ``spread`` deals them out. ``condition`` can narrow the match further; it and
    ``right`` must not use other column names of ``left``."""
    dealt = left.withColumn("_deal", F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(0))
    r = right.withColumnRenamed(key, "_right_key").withColumn("_right_deal", F.lit(0).cast("bigint"))
    same = (F.col(key) == F.col("_right_key")) & (F.col("_deal") == F.col("_right_deal"))
    joined = dealt.join(r, same if condition is None else same & condition, "left")
    return joined.drop("_deal", "_right_key", "_right_deal")
