"""Order fact, status events, stage durations and the JSON cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from courierlake.functions import (
    date_id,
    md5_id,
    minutes_between,
    time_id,
    ts_text,
)
from courierlake.schemas import MONEY

ORDER_FACT_COLUMNS = [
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
    "is_cancelled",
    "is_delivered",
    "ingested_at",
    "source_snapshot_date",
]

# Milestone statuses derived from the order export's own timestamps.
BASE_MILESTONES = [("PLACED", "created_at"), ("DELIVERED", "delivered_at"), ("CANCELLED", "cancelled_at")]
EXTRA_MILESTONES = [
    ("ACCEPTED", "accepted_at"),
    ("ARRIVED_AT_VENDOR", "arrived_at_vendor_at"),
    ("PICKED_UP", "picked_up_at"),
]
DERIVED_SOURCE = "derived_from_orders"
AUDIT_SOURCE = "audit_log"


def fact_order(snapshot: DataFrame, snapshot_date=None, run_at=None) -> DataFrame:
    """Order header, one row per order of the export. The flags follow the
    timestamps, not the status text, and both may be true."""
    snap_date = F.lit(snapshot_date).cast("date") if snapshot_date is not None else F.lit(None).cast("date")
    loaded = F.lit(run_at).cast("timestamp") if run_at is not None else F.lit(None).cast("timestamp")
    return snapshot.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "vendor_id",
        "driver_id",
        "created_at",
        "delivered_at",
        "cancelled_at",
        F.col("status").alias("status_current"),
        F.col("subtotal_amount").alias("order_value_app"),
        "delivery_fee",
        "small_order_surcharge",
        "discount_amount",
        F.col("cancelled_at").isNotNull().alias("is_cancelled"),
        F.col("delivered_at").isNotNull().alias("is_delivered"),
        loaded.alias("ingested_at"),
        snap_date.alias("source_snapshot_date"),
    )


def app_total(subtotal="subtotal_amount", fee="delivery_fee", coalesce_fee: bool = False) -> Column:
    """Price the app charged: subtotal + fee + surcharge - discount, the
    optional parts as 0. The settlement match keeps a NULL fee NULL; the
    profitability mart counts it as 0."""
    fee_c = F.coalesce(F.col(fee), F.lit(0)) if coalesce_fee else F.col(fee)
    total = (
        F.col(subtotal)
        + fee_c
        + F.coalesce(F.col("small_order_surcharge"), F.lit(0))
        - F.coalesce(F.col("discount_amount"), F.lit(0))
    )
    return total.cast(MONEY)


def status_events_from_orders(orders: DataFrame, milestones=None) -> DataFrame:
    """Unpivot the milestone timestamps of the export to one event per order
    and status, skipping NULL times."""
    milestones = milestones or BASE_MILESTONES
    pairs = F.array(
        *[F.struct(F.lit(s).alias("status"), F.col(c).alias("status_ts")) for s, c in milestones]
    )
    ev = orders.filter(F.col("order_id").isNotNull()).select("order_id", F.inline(pairs))
    ev = ev.filter(F.col("status_ts").isNotNull())
    return ev.select(
        md5_id("order_id", "status", ts_text("status_ts"), F.lit(DERIVED_SOURCE)).alias("event_id"),
        "order_id",
        "status",
        "status_ts",
        F.lit(DERIVED_SOURCE).alias("event_source"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_file"),
    )


def status_events_from_audit(audit: DataFrame) -> DataFrame:
    """Every audit row as an event, repeats kept. Rows equal in order,
    status and time share an ``event_id``."""
    return audit.select(
        md5_id("order_id", "status", ts_text("status_ts"), F.lit(AUDIT_SOURCE)).alias("event_id"),
        "order_id",
        "status",
        "status_ts",
        F.lit(AUDIT_SOURCE).alias("event_source"),
        "ingested_at",
        "source_file",
    )


def first_status_times(events: DataFrame, statuses) -> DataFrame:
    """Pivot: earliest non-NULL time of each listed status (compared
    exactly) per order, one row per order with any dated event."""
    dated = events.filter(F.col("status_ts").isNotNull())
    aggs = [
        F.min(F.when(F.col("status") == s, F.col("status_ts"))).alias(s.lower() + "_ts")
        for s in statuses
    ]
    return dated.groupBy("order_id").agg(*aggs)


def stage_durations(events: DataFrame) -> DataFrame:
    """Per order: kitchen time (COOKING to READY), driver wait (arrival at
    the vendor to READY and to PICKED_UP) and whether a cancellation came
    after the food was ready."""
    t = first_status_times(events, ["COOKING", "READY", "ARRIVED_AT_VENDOR", "PICKED_UP", "CANCELLED"])
    after_prep = (
        F.when(F.col("cancelled_ts").isNull(), F.lit(None).cast(BooleanType()))
        .when(F.col("ready_ts").isNull(), F.lit(False))
        .otherwise(F.col("ready_ts") < F.col("cancelled_ts"))
    )
    return t.select(
        "order_id",
        minutes_between("cooking_ts", "ready_ts").alias("kitchen_time_minutes"),
        minutes_between("arrived_at_vendor_ts", "ready_ts").alias("driver_wait_to_ready_minutes"),
        minutes_between("arrived_at_vendor_ts", "picked_up_ts").alias("driver_wait_to_pickup_minutes"),
        after_prep.alias("cancelled_after_food_prepared"),
    )


def time_in_status(audit: DataFrame) -> DataFrame:
    """How long each order stayed in each status: statuses normalised,
    earliest entry per status, then the gap to the next status entered.
    The window is per order (a handful of rows)."""
    entered = (
        audit.filter(F.col("status_ts").isNotNull())
        .select("order_id", F.upper(F.trim("status")).alias("status"), "status_ts")
        .groupBy("order_id", "status")
        .agg(F.min("status_ts").alias("entered_at"))
    )
    w = Window.partitionBy("order_id").orderBy("entered_at", "status")
    nxt = F.lead("entered_at").over(w)
    return entered.select(
        "order_id",
        "status",
        "entered_at",
        F.lead("status").over(w).alias("next_status"),
        minutes_between(F.col("entered_at"), nxt).alias("minutes_in_status"),
    )


def status_reconciliation(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Exported status against the last status of the audit log (latest
    time, then latest load, then greatest name)."""
    norm = F.upper(F.trim("status"))
    last = (
        audit.filter(F.col("status_ts").isNotNull())
        .select("order_id", norm.alias("s"), "status_ts", "ingested_at")
        .groupBy("order_id")
        .agg(F.max_by("s", F.struct("status_ts", "ingested_at", "s")).alias("audit_status"))
    )
    out = orders.select("order_id", norm.alias("export_status")).join(last, "order_id", "left")
    outcome = (
        F.when(F.col("audit_status").isNull(), "NO_AUDIT")
        .when(F.col("export_status") == F.col("audit_status"), "MATCH")
        .when(F.col("export_status").isNull(), "EXPORT_NULL")
        .otherwise("MISMATCH")
    )
    return out.select("order_id", "export_status", "audit_status", outcome.alias("outcome"))


TIMELINE_STATUSES = ["PLACED", "ACCEPTED", "COOKING", "READY", "ARRIVED_AT_VENDOR", "PICKED_UP", "DELIVERED", "CANCELLED"]
# Export column holding the same milestone, where the export has one.
EXPORT_MILESTONES = {
    "PLACED": "created_at",
    "ACCEPTED": "accepted_at",
    "ARRIVED_AT_VENDOR": "arrived_at_vendor_at",
    "PICKED_UP": "picked_up_at",
    "DELIVERED": "delivered_at",
    "CANCELLED": "cancelled_at",
}


def status_timeline(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per exported order: for every milestone the earliest audit
    time (status trimmed and upper-cased) beside the export's own
    timestamp, the audit rows seen, and how many milestones the two
    sources date differently."""
    norm = audit.filter(F.col("status_ts").isNotNull()).withColumn("status", F.upper(F.trim("status")))
    firsts = norm.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("audit_rows"),
        *[F.min(F.when(F.col("status") == s, F.col("status_ts"))).alias(f"audit_{s.lower()}_ts") for s in TIMELINE_STATUSES],
    )
    j = orders.filter(F.col("order_id").isNotNull()).join(firsts, "order_id", "left")
    differ = [
        F.when(~F.col(f"audit_{s.lower()}_ts").eqNullSafe(F.col(c)), 1).otherwise(0) for s, c in EXPORT_MILESTONES.items()
    ]
    total = differ[0]
    for d in differ[1:]:
        total = total + d
    return j.select(
        "order_id",
        F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"),
        *[F.col(f"audit_{s.lower()}_ts") for s in TIMELINE_STATUSES],
        *[F.col(c).alias(f"export_{s.lower()}_ts") for s, c in EXPORT_MILESTONES.items()],
        total.alias("milestones_differing"),
    )


def calendar_keys(orders: DataFrame) -> DataFrame:
    """Date (yyyymmdd) and time (hhmmss) keys of creation and delivery."""
    return orders.select(
        "order_id",
        date_id("created_at").alias("created_date_id"),
        time_id("created_at").alias("created_time_id"),
        date_id("delivered_at").alias("delivered_date_id"),
        time_id("delivered_at").alias("delivered_time_id"),
    )


# --- JSON cart -----------------------------------------------------------------

# The cart blob changed shape three times; one schema covers all of them and
# every leaf is read as text (numbers keep their JSON spelling).
_S = StringType()
CART_SCHEMA = StructType(
    [
        StructField(
            "items",
            ArrayType(
                StructType(
                    [
                        StructField("name", _S),
                        StructField("qty", _S),
                        StructField("price", _S),
                        StructField("mods", ArrayType(_S)),
                    ]
                )
            ),
        ),
        StructField(
            "cart",
            StructType(
                [
                    StructField(
                        "lines",
                        ArrayType(
                            StructType(
                                [
                                    StructField("item_name", _S),
                                    StructField("quantity", _S),
                                    StructField("unit_price", _S),
                                    StructField(
                                        "customizations",
                                        ArrayType(StructType([StructField("label", _S)])),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        StructField(
            "line_items",
            ArrayType(
                StructType(
                    [
                        StructField("title", _S),
                        StructField("qty", _S),
                        StructField(
                            "price",
                            StructType([StructField("amount", _S), StructField("minor_units", _S)]),
                        ),
                        StructField("options", ArrayType(_S)),
                        StructField("discount", StructType([StructField("amount", _S)])),
                    ]
                )
            ),
        ),
    ]
)


def _int(c: Column) -> Column:
    d = c.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def with_items(orders: DataFrame) -> DataFrame:
    """Orders with a readable cart, with the column ``items``: name (trimmed,
    lower-case), integer quantity, unit price and item discount in currency
    units, and the option labels of each item in document order. Blobs that are
    NULL, empty or not well-formed JSON (truncated ones included) are left out;
    an unreadable field is NULL."""
    valid = orders.filter(F.try_parse_json("order_details").isNotNull())
    cart = valid.withColumn("c", F.from_json("order_details", CART_SCHEMA))

    items = F.transform(
        F.coalesce(F.col("c.items"), F.array()),
        lambda e: F.struct(
            e["name"].alias("name"),
            e["qty"].alias("qty"),
            e["price"].try_cast("decimal(38,10)").alias("price"),
            e["mods"].alias("options"),
            F.lit(None).cast("decimal(38,10)").alias("discount"),
        ),
    )
    lines = F.transform(
        F.coalesce(F.col("c.cart.lines"), F.array()),
        lambda e: F.struct(
            e["item_name"].alias("name"),
            e["quantity"].alias("qty"),
            e["unit_price"].try_cast("decimal(38,10)").alias("price"),
            F.transform(e["customizations"], lambda o: o["label"]).alias("options"),
            F.lit(None).cast("decimal(38,10)").alias("discount"),
        ),
    )

    def minor(amount: Column, flag: Column) -> Column:
        a = amount.try_cast("decimal(38,10)")
        return F.when(F.lower(flag) == "true", a / 100).otherwise(a)

    line_items = F.transform(
        F.coalesce(F.col("c.line_items"), F.array()),
        lambda e: F.struct(
            e["title"].alias("name"),
            e["qty"].alias("qty"),
            minor(e["price"]["amount"], e["price"]["minor_units"]).alias("price"),
            e["options"].alias("options"),
            (e["discount"]["amount"].try_cast("decimal(38,10)") / 100).alias("discount"),
        ),
    )
    typed = F.transform(
        F.concat(items, lines, line_items),
        lambda e: F.struct(
            F.lower(F.trim(e["name"])).alias("item_name"),
            _int(e["qty"]).alias("quantity"),
            e["price"].try_cast(MONEY).alias("unit_price"),
            e["options"].alias("options"),
            e["discount"].try_cast(MONEY).alias("item_discount"),
        ),
    )
    return cart.withColumn("items", typed).drop("c")


def order_items(orders: DataFrame) -> DataFrame:
    """One row per cart item, numbered from 1 in document order (see
    :func:`with_items`)."""
    exploded = with_items(orders).select("order_id", F.posexplode("items").alias("pos", "it"))
    return exploded.select("order_id", (F.col("pos") + 1).cast("int").alias("item_index"), "it.*")


def cart_reconciliation(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Header subtotal of each order with items against the sum of its cart lines
    (quantity x unit price - item discount); lines with NULL quantity or price are
    skipped and counted. Each cart is summed in place, without a shuffle."""

    def usable(e: Column) -> Column:
        return e["quantity"].isNotNull() & e["unit_price"].isNotNull()

    def line(e: Column) -> Column:
        return (e["quantity"].cast("decimal(10,0)") * e["unit_price"] - F.coalesce(e["item_discount"], F.lit(0))).cast("decimal(38,4)")

    read = F.filter("items", usable)
    total = F.aggregate(F.transform(read, line), F.lit(0).cast("decimal(38,4)"), lambda s, x: (s + x).cast("decimal(38,4)"))
    summed = with_items(orders).filter(F.size("items") > 0).select(
        "order_id",
        F.size("items").cast("bigint").alias("items"),
        (F.size("items") - F.size(read)).cast("bigint").alias("unreadable_items"),
        F.when(F.size(read) > 0, total).cast(MONEY).alias("cart_total"),
        "subtotal_amount",
    )
    diff = (F.col("subtotal_amount") - F.col("cart_total")).cast(MONEY)
    return summed.withColumns({"difference": diff, "is_consistent": F.abs(diff) <= F.lit(tolerance)})
