"""Order profitability and the money questions built on the settlement
fact, payouts and clawbacks. Every many-to-one source is aggregated to
order (or refund) grain before it is joined, so nothing is double counted."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.functions import plain_key, week_start
from courierlake.operators.orders import app_total
from courierlake.operators.ranking import group_row_number
from courierlake.operators.settlements import left_join_keyed
from courierlake.schemas import MONEY

PROFITABILITY_COLUMNS = [
    "order_id",
    "customer_id",
    "vendor_id",
    "driver_id",
    "created_at",
    "delivered_at",
    "cancelled_at",
    "status_current",
    "order_value_app",
    "delivery_fee",
    "small_order_surcharge",
    "discount_amount",
    "app_total_amount",
    "settled_net_amount",
    "refund_net_amount",
    "matched_settlement_lines",
    "refund_settlement_lines",
    "non_refund_settlement_lines",
    "app_vs_settlement_net_diff",
    "driver_payout_amount",
    "driver_surge_bonus_amount",
    "net_revenue_provisional",
]


def settlement_per_order(fact: DataFrame) -> DataFrame:
    """Settled money per order: net of charges, net of refunds (signed)
    and line counts. Partial aggregation runs before the shuffle."""
    net = F.coalesce(F.col("net_amount"), F.lit(0))
    refund = F.col("is_refund")
    return (
        fact.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(~refund, net).otherwise(F.lit(0))).cast(MONEY).alias("settled_net_amount"),
            F.sum(F.when(refund, net).otherwise(F.lit(0))).cast(MONEY).alias("refund_net_amount"),
            F.count(F.lit(1)).alias("matched_settlement_lines"),
            F.count_if(refund).alias("refund_settlement_lines"),
            F.count_if(~refund).alias("non_refund_settlement_lines"),
        )
    )


def order_profitability(order_fact: DataFrame, settlement_fact: DataFrame) -> DataFrame:
    """App price against settled cash per order. Orders without settlement
    lines keep NULL sums and counts; provisional net revenue counts them
    as 0. Driver payouts are not part of this mart (NULL)."""
    base = order_fact.withColumn(
        "app_total_amount", app_total(subtotal="order_value_app", coalesce_fee=True)
    )
    j = base.join(settlement_per_order(settlement_fact), "order_id", "left")
    payout = F.lit(None).cast(MONEY)
    j = j.withColumns(
        {
            "app_vs_settlement_net_diff": (F.col("app_total_amount") - F.col("settled_net_amount")).cast(MONEY),
            "driver_payout_amount": payout,
            "driver_surge_bonus_amount": payout,
        }
    )
    net = (
        F.coalesce(F.col("settled_net_amount"), F.lit(0))
        + F.coalesce(F.col("refund_net_amount"), F.lit(0))
        - F.coalesce(F.col("driver_payout_amount"), F.lit(0))
    )
    return j.withColumn("net_revenue_provisional", net.cast(MONEY)).select(*PROFITABILITY_COLUMNS)


def payouts_per_order(payouts: DataFrame) -> DataFrame:
    """Money paid to drivers per order: surge bonuses, and all other types
    (NULL where there is none). Every payout counts, repeated ones too."""
    surge = F.col("payout_type") == "surge_bonus"
    return (
        payouts.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(~surge, F.col("amount"))).cast(MONEY).alias("driver_payout_amount"),
            F.sum(F.when(surge, F.col("amount"))).cast(MONEY).alias("driver_surge_bonus_amount"),
        )
    )


def after_payouts(profitability: DataFrame, payouts: DataFrame) -> DataFrame:
    """The profitability mart with driver payouts and surge bonuses filled in
    and subtracted from the settled cash."""
    paid = ["driver_payout_amount", "driver_surge_bonus_amount"]
    j = profitability.drop(*paid).join(payouts_per_order(payouts), "order_id", "left")
    settled, refunded, payout, bonus = (F.coalesce(c, F.lit(0)) for c in ("settled_net_amount", "refund_net_amount", *paid))
    return j.withColumn("net_revenue_provisional", (settled + refunded - payout - bonus).cast(MONEY)).select(*PROFITABILITY_COLUMNS)


def size_band(c) -> F.Column:
    return (
        F.when(c.isNull(), "UNKNOWN")
        .when(c < 30, "<30")
        .when(c < 60, "30-60")
        .when(c < 100, "60-100")
        .otherwise("100+")
    )


def net_revenue_per_order(profitability: DataFrame, payouts: DataFrame) -> DataFrame:
    """Net revenue after refunds and all driver payouts (every payout id,
    repeats included: money actually paid), averaged by order size band,
    over orders with at least one settlement line."""
    paid = payouts.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    p = profitability.filter(F.col("matched_settlement_lines").isNotNull()).join(paid, "order_id", "left")
    net = (
        F.coalesce(F.col("settled_net_amount"), F.lit(0))
        + F.coalesce(F.col("refund_net_amount"), F.lit(0))
        - F.coalesce(F.col("_paid"), F.lit(0))
    ).cast(MONEY)
    return (
        p.select(size_band(F.col("app_total_amount")).alias("size_band"), net.alias("_net"))
        .groupBy("size_band")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_net").cast(MONEY).alias("total_net"))
        .withColumn("avg_net", F.round(F.col("total_net") / F.col("orders"), 4).cast(MONEY))
    )


def settlement_discrepancies(settlement_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose app price differs from the sum of their non-refund gross
    settlement amounts (positive means short-paid)."""
    charges = (
        settlement_fact.filter(F.col("order_id").isNotNull() & ~F.col("is_refund"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("charge_lines"), F.sum("gross_amount").cast(MONEY).alias("settled_gross"))
    )
    o = orders.select("order_id", app_total().alias("app_total_amount"))
    j = charges.join(o, "order_id")
    j = j.filter(
        F.col("app_total_amount").isNotNull()
        & F.col("settled_gross").isNotNull()
        & (F.col("app_total_amount") != F.col("settled_gross"))
    )
    return j.select(
        "order_id",
        "charge_lines",
        "app_total_amount",
        "settled_gross",
        (F.col("app_total_amount") - F.col("settled_gross")).cast(MONEY).alias("discrepancy"),
    )


def unrecovered_refunds(linkage: DataFrame, orders: DataFrame, clawbacks: DataFrame) -> DataFrame:
    """Per vendor: refunded money, recovered through clawbacks (capped per
    refund at what was refunded) and still unrecovered. Clawbacks recorded
    twice (identical but for their id) count once; they are summed per
    refund transaction before the join."""
    cb = (
        clawbacks.select("vendor_id", "order_id", "refund_transaction_id", "amount", "recovered_at")
        .distinct()
        .groupBy("refund_transaction_id")
        .agg(F.sum("amount").alias("_recovered"))
    )
    vendors = orders.select(F.col("order_id").alias("_oid"), "vendor_id")
    r = left_join_keyed(linkage, vendors, "linked_order_id", "_oid")
    r = left_join_keyed(r, cb, "transaction_id", "refund_transaction_id")
    refunded = (-F.coalesce(F.col("net_amount"), F.lit(0))).cast(MONEY)
    recovered = F.coalesce(F.col("_recovered"), F.lit(0)).cast(MONEY)
    r = r.select("vendor_id", refunded.alias("_refunded"), recovered.alias("_recovered"))
    return r.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("_refunded").cast(MONEY).alias("refunded_amount"),
        F.sum(F.least("_recovered", "_refunded")).cast(MONEY).alias("recovered_amount"),
        F.sum(F.greatest(F.col("_refunded") - F.col("_recovered"), F.lit(0))).cast(MONEY).alias("unrecovered_amount"),
    )


def surge_bonus_vs_fees(orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Weekly surge fees collected (delivered orders) against surge bonuses
    paid for those weeks' orders."""
    o = orders.select("order_id", week_start("created_at").alias("week_start_date"), "surge_fee_amount", "delivered_at")
    fees = o.filter(F.col("delivered_at").isNotNull()).groupBy("week_start_date").agg(
        F.sum("surge_fee_amount").alias("surge_fees")
    )
    bonus = (
        payouts.filter(F.col("payout_type") == "surge_bonus")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_b"))
        .join(o.select("order_id", "week_start_date"), "order_id")
        .groupBy("week_start_date")
        .agg(F.sum("_b").alias("surge_bonus"))
    )
    bonus = bonus.withColumnRenamed("week_start_date", "_week")
    j = fees.join(bonus, fees["week_start_date"].eqNullSafe(bonus["_week"]), "full")
    week = F.coalesce(F.col("week_start_date"), F.col("_week"))
    f = F.coalesce(F.col("surge_fees"), F.lit(0)).cast(MONEY)
    b = F.coalesce(F.col("surge_bonus"), F.lit(0)).cast(MONEY)
    return j.select(week.alias("week_start_date"), f.alias("surge_fees"), b.alias("surge_bonus"), (f - b).cast(MONEY).alias("surge_margin"))


def top_ltv_customers(profitability: DataFrame, orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Top ``share`` of customers by lifetime provisional net revenue
    (ranks 1..ceil(share x N), ties by id), with their usual drop-off area
    (most frequent spelling key, ties to the smaller key).

    N is one scalar computed first. The ranks come from a distributed sort
    of all customers (the cut-off grows with the data, so the top rows are
    never merged in one task)."""
    ltv = (
        profitability.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net_revenue_provisional").cast(MONEY).alias("ltv"), F.count(F.lit(1)).alias("orders"))
    )
    n = ltv.count()
    k = math.ceil(Fraction(str(share)) * n)
    ranked = group_row_number(ltv, [], [F.col("ltv").desc(), F.col("customer_id").asc()], out="ltv_rank")
    ranked = ranked.filter(F.col("ltv_rank") <= k)
    top = ranked.select("customer_id")
    key = F.nullif(plain_key("dropoff_area"), F.lit(""))
    drops = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", key.alias("_k"))
        .filter(F.col("_k").isNotNull())
        .groupBy("customer_id", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(top.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min_by("_k", F.struct(-F.col("_n"), F.col("_k"))).alias("usual_dropoff"))
    )
    return ranked.join(drops, "customer_id", "left").select("customer_id", "ltv_rank", "ltv", "orders", "usual_dropoff")


def duplicate_payouts(payouts: DataFrame) -> DataFrame:
    """Payouts paid more than once under a new id (identical driver, order,
    type, amount and payment time), per driver: how many payments were
    repeated, how many extra payouts went out and the money paid in excess."""
    same = ["driver_id", "order_id", "payout_type", "amount", "paid_at"]
    groups = payouts.groupBy(*same).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return groups.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("repeated_payments"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("extra_payouts"),
        F.sum(F.col("amount") * (F.col("_n") - 1)).cast(MONEY).alias("excess_amount"),
    )
