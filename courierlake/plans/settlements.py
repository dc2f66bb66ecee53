"""Jobs over the payment settlement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.operators import audits, metrics, profitability, refunds, settlements, statement
from courierlake.plans.common import Staged, run_dir
from courierlake.plans.vendors import commission_revenue_by_vendor
from courierlake.sources import publish_table


def settlement_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Staged(spark, tables_dir).settlements_clean.select(*settlements.CLEAN_COLUMNS)


def settlement_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Weekly load: clean every landed line, match it to its order and
    publish the payment settlement fact at ``out`` (a fresh run folder by
    default; no line dropped)."""
    fact = Staged(spark, tables_dir).settlement_fact.select(*settlements.FACT_COLUMNS)
    path = out or run_dir(spark, tables_dir, "settlement_fact")
    publish_table(fact, path)
    return spark.read.parquet(path)


def refund_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.refund_linkage(Staged(spark, tables_dir).settlement_fact).drop("transaction_id")


def settlement_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.parse_rejects(Staged(spark, tables_dir).settlements_clean)


def net_settled_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.net_settled_revenue(Staged(spark, tables_dir).settlement_fact)


def refund_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.refund_amount(Staged(spark, tables_dir).settlement_fact)


def settlement_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.settlement_match_rate(Staged(spark, tables_dir).settlement_fact)


def weekly_settlement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekly_settlement_summary(Staged(spark, tables_dir).settlement_fact)


def settlement_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return profitability.settlement_discrepancies(s.settlement_fact, s.t.order_snapshot)


def unrecovered_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    link = settlements.refund_linkage(s.settlement_fact)
    return profitability.unrecovered_refunds(link, s.t.order_snapshot, s.t.vendor_clawbacks)


def order_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return profitability.order_profitability(s.order_fact, s.settlement_fact)


def order_profitability_after_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order profitability after what drivers were paid for the order."""
    return profitability.after_payouts(order_profitability(spark, tables_dir), Staged(spark, tables_dir).t.driver_payouts)


def net_revenue_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    prof = profitability.order_profitability(s.order_fact, s.settlement_fact)
    return profitability.net_revenue_per_order(prof, s.t.driver_payouts)


def surge_bonus_vs_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    snap = s.t.order_snapshot.filter(F.col("order_id").isNotNull())
    return profitability.surge_bonus_vs_fees(snap, s.t.driver_payouts)


def top_ltv_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    prof = profitability.order_profitability(s.order_fact, s.settlement_fact)
    return profitability.top_ltv_customers(prof, s.t.order_snapshot)


def duplicate_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver payouts paid twice under a new id, per driver."""
    return profitability.duplicate_payouts(Staged(spark, tables_dir).t.driver_payouts)


def driver_payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries nobody was paid for, paid twice or to another driver."""
    t = Staged(spark, tables_dir).t
    return audits.payout_reconciliation(t.order_snapshot, t.driver_payouts)


def monthly_income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the platform earned and paid in each month."""
    t = Staged(spark, tables_dir).t
    return statement.monthly_income_statement(
        t.order_snapshot,
        commission_revenue_by_vendor(spark, tables_dir),
        t.settlement_lines_raw,
        t.driver_payouts,
        t.vendor_clawbacks,
    )


def refund_order_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders proposed for refunds that name neither their order nor its charge."""
    s = Staged(spark, tables_dir)
    fact = s.settlement_fact
    once = statement.delivered_once(s.t.settlement_lines_raw)
    return refunds.propose_orders(*refunds.unlinked_refunds(once, settlements.refund_linkage(fact), fact))
