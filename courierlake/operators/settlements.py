"""Payment settlement lines: cleaning, matching to orders, refund linkage
and the reconciliation reports built on the settlement fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import (
    amount_text,
    iso_date,
    md5_id,
    trim_to_null,
    try_decimal,
)
from courierlake.operators.orders import app_total
from courierlake.schemas import MONEY

LINEAGE = ["source_file", "source_row_number", "ingested_at"]
# An amount like '(45.00)' or 'GHS (45.00)': negative, as accountants write it.
IN_PARENTHESES = r"^[^()0-9]*\([^()]*[0-9][^()]*\)\s*$"
CLEAN_COLUMNS = [
    "settlement_date",
    "reference_raw",
    "reference_clean",
    "transaction_id",
    "transaction_type",
    "currency",
    "gross_amount_text",
    "processor_fee_text",
    "net_amount_text",
    "gross_amount",
    "processor_fee",
    "net_amount",
    "is_refund",
    "settlement_line_id",
    *LINEAGE,
]
FACT_COLUMNS = [
    "settlement_line_id",
    "settlement_date",
    "reference_raw",
    "reference_clean",
    "transaction_id",
    "transaction_type",
    "currency",
    "gross_amount",
    "processor_fee",
    "net_amount",
    "is_refund",
    "order_id",
    "match_status",
    "match_confidence",
    "app_total_amount",
    "gross_discrepancy_amount",
    "net_discrepancy_amount",
    *LINEAGE,
]


def clean_settlements(raw: DataFrame) -> DataFrame:
    """One row per raw line (repeats and re-delivered files kept).

    * reference: trim, upper-case, drop one leading '#', remove all
      whitespace; empty gives NULL;
    * amounts: keep digits, '.' and '-', then a decimal (NULL if not a
      number), so '(45.00)' reads +45 and '1.2.3' NULL;
    * refund: the type mentions 'refund', or net or gross is negative;
    * ``settlement_line_id``: MD5 of file, row number, raw date, trimmed raw
      reference and trimmed raw transaction id.

    ``original_reference`` (trimmed) and the raw date and amounts are kept
    for the refund linkage and the reject report."""
    ref = F.upper(F.trim("reference_id"))
    ref = F.regexp_replace(ref, r"^#", "")
    ref = F.nullif(F.regexp_replace(ref, r"\s", ""), F.lit(""))
    gross_t, fee_t, net_t = amount_text("amount_gross"), amount_text("processor_fee"), amount_text("amount_net")
    gross, fee, net = (try_decimal(c, 18, 4) for c in (gross_t, fee_t, net_t))
    refund = (
        F.coalesce(F.lower("transaction_type").contains("refund"), F.lit(False))
        | F.coalesce(net < 0, F.lit(False))
        | F.coalesce(gross < 0, F.lit(False))
    )
    line_id = md5_id(
        "source_file",
        "source_row_number",
        "settlement_date",
        F.trim("reference_id"),
        F.trim("transaction_id"),
        null_as="",
    )
    return raw.select(
        iso_date("settlement_date").alias("settlement_date"),
        F.col("reference_id").alias("reference_raw"),
        ref.alias("reference_clean"),
        trim_to_null("transaction_id").alias("transaction_id"),
        trim_to_null("transaction_type").alias("transaction_type"),
        trim_to_null("currency").alias("currency"),
        gross_t.alias("gross_amount_text"),
        fee_t.alias("processor_fee_text"),
        net_t.alias("net_amount_text"),
        gross.alias("gross_amount"),
        fee.alias("processor_fee"),
        net.alias("net_amount"),
        refund.alias("is_refund"),
        line_id.alias("settlement_line_id"),
        *LINEAGE,
        F.col("settlement_date").alias("settlement_date_raw"),
        F.col("amount_gross").alias("amount_gross_raw"),
        F.col("processor_fee").alias("processor_fee_raw"),
        F.col("amount_net").alias("amount_net_raw"),
        trim_to_null("original_reference").alias("original_reference"),
    )


def left_join_keyed(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on ``left_key = right_key`` where rows with a NULL key skip
    the join (they can match nothing) instead of all hashing to one
    shuffle partition; they come back with NULL right-side columns."""
    keyed = left.filter(F.col(left_key).isNotNull()).join(right, F.col(left_key) == F.col(right_key), "left")
    unkeyed = left.filter(F.col(left_key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    )
    return keyed.unionByName(unkeyed)


def match_settlements(cleaned: DataFrame, orders: DataFrame) -> DataFrame:
    """Settlement fact: each line with the order whose id, written as
    decimal text, equals the clean reference ('007' never matches order 7).

    Lines without a reference skip the join instead of piling their NULL
    key into one shuffle partition. The orders side is shuffled on the id
    text; Spark broadcasts it instead when it is small enough."""
    o = orders.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("_key"),
        F.col("order_id").alias("_order_id"),
        app_total().alias("_app_total"),
    )
    lines = left_join_keyed(cleaned, o, "reference_clean", "_key")
    matched = F.col("_order_id").isNotNull()
    status = (
        F.when(F.col("reference_clean").isNull(), "NO_REFERENCE")
        .when(~matched, "NO_ORDER_MATCH")
        .otherwise("MATCHED")
    )
    charge = matched & ~F.col("is_refund")
    return lines.select(
        *cleaned.columns,
        F.col("_order_id").alias("order_id"),
        status.alias("match_status"),
        F.when(matched, "HIGH").otherwise("NONE").alias("match_confidence"),
        F.col("_app_total").alias("app_total_amount"),
        F.when(charge, F.col("_app_total") - F.col("gross_amount")).cast(MONEY).alias("gross_discrepancy_amount"),
        F.when(charge, F.col("_app_total") - F.col("net_amount")).cast(MONEY).alias("net_discrepancy_amount"),
    )


def refund_linkage(fact: DataFrame) -> DataFrame:
    """Refund lines linked to their order: directly through their own
    reference, else through the charge whose transaction id the refund names
    in ``original_reference`` (earliest load, then smallest file, when a
    re-delivered file repeats the charge). Unlinked refunds stay."""
    charges = (
        fact.filter(~F.col("is_refund") & F.col("transaction_id").isNotNull())
        .groupBy(F.col("transaction_id").alias("_txn"))
        .agg(
            F.min_by(
                F.struct(F.col("transaction_id").alias("txn"), F.col("order_id").alias("oid")),
                F.struct(
                    F.col("ingested_at").isNull(), "ingested_at", F.col("source_file").isNull(), "source_file"
                ),
            ).alias("_charge")
        )
    )
    refunds = fact.filter(F.col("is_refund"))
    j = left_join_keyed(refunds, charges, "original_reference", "_txn")
    linked = F.coalesce(F.col("order_id"), F.col("_charge.oid"))
    method = (
        F.when(F.col("order_id").isNotNull(), "REFERENCE")
        .when(F.col("_charge.oid").isNotNull(), "ORIGINAL_TRANSACTION")
        .otherwise("UNLINKED")
    )
    return j.select(
        "settlement_line_id",
        "source_file",
        "source_row_number",
        "net_amount",
        "transaction_id",
        F.col("_charge.txn").alias("charge_transaction_id"),
        linked.alias("linked_order_id"),
        method.alias("link_method"),
    )


def parse_rejects(cleaned: DataFrame) -> DataFrame:
    """(line, field) pairs whose raw date or amount is present but did not
    type, plus one ``amount_sign`` row for each amount in parentheses, alone or
    after a currency, whose number lost its sign in cleaning."""

    def flag(field: str, raw_col: str, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(field).alias("field"), F.col(raw_col).alias("raw_value")))

    amounts = [
        ("amount_gross", "amount_gross_raw", "gross_amount"),
        ("processor_fee", "processor_fee_raw", "processor_fee"),
        ("amount_net", "amount_net_raw", "net_amount"),
    ]
    rows = [
        flag(field, raw_col, (F.trim(F.col(raw_col)) != "") & F.col(typed).isNull())
        for field, raw_col, typed in [("settlement_date", "settlement_date_raw", "settlement_date"), *amounts]
    ]
    rows += [flag("amount_sign", raw_col, F.col(raw_col).rlike(IN_PARENTHESES) & (F.col(typed) >= 0)) for _, raw_col, typed in amounts]
    flagged = F.filter(F.array(*rows), lambda x: x.isNotNull())
    return cleaned.select("source_file", "source_row_number", F.inline(flagged))
