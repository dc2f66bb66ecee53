"""Exact percentiles per group without gathering a group in one task.

``percentile`` (exact) buffers every value of a group in one aggregation
buffer; one acquisition channel can hold a third of all customers. Instead
each value gets its rank inside its group from
:func:`courierlake.operators.ranking.group_row_number` (a distributed sort),
and only the one or two rows at the target ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.operators.ranking import group_row_number


def exact_percentile(df: DataFrame, keys, value: str, p: float) -> DataFrame:
    """Percentile ``p`` of ``value`` per group of ``keys`` (NULL keys form
    their own group; NULL values are ignored), interpolated linearly
    between the neighbouring ranks like ``percentile``. Returns ``keys`` +
    ``percentile``; groups without values are absent."""
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = group_row_number(v, keys, [F.col("_v")], out="_rank", size="_size")
    pos = F.lit(p) * (F.col("_size") - 1) + 1
    lo, hi = F.floor(pos), F.ceil(pos)
    picked = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi)).withColumn("_frac", pos - lo)
    g = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0))
    res = picked.groupBy(g.alias("_g")).agg(
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi"), F.first("_frac").alias("_frac")
    )
    return res.select(
        *[F.col("_g")[k].alias(k) for k in keys],
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("percentile"),
    )
