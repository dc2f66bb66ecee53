"""Checks between tables: deliveries against driver pay, and facts whose
dimension row is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.schemas import MONEY


def payout_reconciliation(orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """One row per order that was delivered or has a payout of type
    'delivery', with the first finding that applies: UNKNOWN_ORDER,
    NOT_DELIVERED, UNPAID, OTHER_DRIVER, PAID_TWICE or PAID. Payouts are summed
    per order and driver first, then per order, so all money appears once."""
    pay = (
        payouts.filter((F.col("payout_type") == "delivery") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payouts"),
            F.sum("amount").cast(MONEY).alias("paid_amount"),
            F.min("driver_id").alias("_least"),
            F.max("driver_id").alias("_most"),
        )
    )
    known = orders.filter(F.col("order_id").isNotNull()).select("order_id", "driver_id", "delivered_at", F.lit(True).alias("_known"))
    both = known.join(pay, "order_id", "full").filter(F.col("payouts").isNotNull() | F.col("delivered_at").isNotNull())
    # All payouts went to the order's driver if the smallest and largest id are theirs.
    own = (F.col("_least") == F.col("driver_id")) & (F.col("_most") == F.col("driver_id"))
    finding = (
        F.when(F.col("_known").isNull(), "UNKNOWN_ORDER")
        .when(F.col("delivered_at").isNull(), "NOT_DELIVERED")
        .when(F.col("payouts").isNull(), "UNPAID")
        .when(~F.coalesce(own, F.lit(False)), "OTHER_DRIVER")
        .when(F.col("payouts") > 1, "PAID_TWICE")
        .otherwise("PAID")
    )
    return both.select(
        "order_id",
        "driver_id",
        "delivered_at",
        F.coalesce("payouts", F.lit(0)).cast("bigint").alias("payouts"),
        F.coalesce("paid_amount", F.lit(0)).cast(MONEY).alias("paid_amount"),
        finding.alias("finding"),
    )


def orphan_keys(fact: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """One row: fact_rows, null_keys, orphan_rows (a key that no row of
    ``parent`` has) and orphan_keys (different ones). Facts are counted by key
    before the join: a key with very many rows is one row there, and repeated
    parent rows multiply nothing."""
    by_key = fact.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    found = parent.select(F.col(key).alias("_key")).distinct().withColumn("_found", F.lit(True))
    orphan = F.col("_key").isNotNull() & F.col("_found").isNull()
    counts = {
        "fact_rows": F.sum("_rows"),
        "null_keys": F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))),
        "orphan_rows": F.sum(F.when(orphan, F.col("_rows"))),
        "orphan_keys": F.count_if(orphan),
    }
    return by_key.join(found, "_key", "left").agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()])
