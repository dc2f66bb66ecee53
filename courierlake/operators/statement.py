"""Monthly income statement over orders, settlements, payouts and clawbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.functions import month_start
from courierlake.operators.settlements import clean_settlements
from courierlake.schemas import MONEY

PARTS = ["commission", "customer_fees", "discounts", "driver_pay", "processor_fees", "refunds", "clawbacks"]
INCOME = ["commission", "customer_fees", "clawbacks"]


def delivered_once(lines: DataFrame) -> DataFrame:
    """Raw settlement lines without those that a later file delivers again: of
    lines equal in all but file name and load time the first load stays (ties:
    smallest file name)."""
    repeated = ["source_file", "ingested_at"]
    same = [c for c in lines.columns if c not in repeated]
    first = F.min(F.struct(F.col("ingested_at").isNull(), "ingested_at", "source_file")).alias("_first")
    once = lines.groupBy(*same).agg(first)
    return once.select(*[F.col(f"_first.{c}").alias(c) if c in repeated else F.col(c) for c in lines.columns])


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def monthly_income_statement(
    orders: DataFrame, commissions: DataFrame, lines: DataFrame, payouts: DataFrame, clawbacks: DataFrame
) -> DataFrame:
    """One row per UTC month with any of: a delivered order (fees and discounts;
    NULL creation times form a NULL month), a commission (``month``,
    ``commission_amount``), a settlement line (by settlement date, else load
    time), a payout or a clawback. ``result`` is income less costs.

    Every source is summed to months on its own, so nothing is multiplied by a
    join, and decimals keep the sums exact. Clawbacks recorded twice under
    different ids count once; payouts count as paid."""
    sales = orders.filter(F.col("delivered_at").isNotNull() & F.col("cancelled_at").isNull()).groupBy(
        month_start("created_at").alias("month")
    ).agg(
        F.sum(_zero("delivery_fee") + _zero("small_order_surcharge") + _zero("surge_fee_amount")).alias("customer_fees"),
        F.sum("discount_amount").alias("discounts"),
    )
    earned = commissions.groupBy("month").agg(F.sum("commission_amount").alias("commission"))
    settled = (
        clean_settlements(delivered_once(lines))
        .groupBy(month_start(F.coalesce("settlement_date", F.to_date("ingested_at"))).alias("month"))
        .agg(
            F.sum("processor_fee").alias("processor_fees"),
            F.abs(F.sum(F.when(F.col("is_refund"), F.col("net_amount")))).alias("refunds"),
        )
    )
    paid = payouts.groupBy(month_start("paid_at").alias("month")).agg(F.sum("amount").alias("driver_pay"))
    recovered = (
        clawbacks.select([c for c in clawbacks.columns if c != "clawback_id"])
        .distinct()
        .groupBy(month_start("recovered_at").alias("month"))
        .agg(F.sum("amount").alias("clawbacks"))
    )
    months = sales
    for part in (earned, settled, paid, recovered):
        months = months.unionByName(part, allowMissingColumns=True)
    total = months.groupBy("month").agg(*[F.coalesce(F.sum(p), F.lit(0)).cast(MONEY).alias(p) for p in PARTS])
    result = sum((F.col(p) if p in INCOME else -F.col(p) for p in PARTS), F.lit(0))
    return total.withColumn("result", result.cast(MONEY))
