"""Successive loads against one load of everything, and marts with filled
columns. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierlake.operators.fulfillment import FULFILLMENT_COLUMNS, with_stages
from courierlake.operators.profitability import PROFITABILITY_COLUMNS, after_payouts
from courierlake.plans.gps import load_pings
from courierlake.schemas import VENDOR_SHEET
from courierlake.sources.files import read_gps_json


def test_late_pings_join_earlier_loads(spark, scratch_dir):
    ping = '{{"driver_id": {}, "ping_ts": "{}", "latitude": "{}", "longitude": "0.2", "battery_level": "50"}}'
    hours = [
        [(1, "2025-09-01T10:00:00Z", "5.1"), (1, "2025-09-01T10:00:30Z", "5.1"), (2, "junk", "5.1"), (2, "2025-09-01T11:00:00Z", "  ")],
        [(1, "2025-09-01T10:00:30Z", "5.1"), (1, "2025-09-01T09:00:00Z", "5.2"), (1, "2025-09-02T00:10:00Z", "5.3"), (3, None, "5")],
    ]
    for i, rows in enumerate(hours):
        with open(f"{scratch_dir}/hour{i}.json", "w") as f:
            f.write("\n".join(ping.format(*r).replace('"None"', "null") for r in rows))
    loads = [read_gps_json(spark, f"{scratch_dir}/hour{i}.json", f"2025-09-02 0{i + 1}:00:00") for i in range(2)]
    for load in (*loads, loads[1]):  # the second one twice
        load_pings(spark, load, f"{scratch_dir}/fact", f"{scratch_dir}/rejects")
    load_pings(spark, loads[0].union(loads[1]), f"{scratch_dir}/fact_once", f"{scratch_dir}/rejects_once")
    fact = lambda name: sorted(map(str, spark.read.parquet(f"{scratch_dir}/{name}").collect()))
    assert fact("fact") == fact("fact_once") and len(fact("fact")) == 5
    assert fact("rejects") == fact("rejects_once")
    reasons = {r["reason"] for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()}
    assert reasons == {"BAD_TIME", "BAD_COORDINATE", "NULL_TIME"}


def test_profitability_after_payouts(spark):
    mart = spark.createDataFrame([(1, "10", "-2"), (2, None, None), (3, "5", "0")], "order_id long, settled string, refund string")
    money = {"settled_net_amount": "settled", "refund_net_amount": "refund"}
    mart = mart.select("order_id", *[F.col(money[c]).cast("decimal(18,4)").alias(c) if c in money else F.lit(None).cast("decimal(18,4)").alias(c) for c in PROFITABILITY_COLUMNS if c != "order_id"])
    paid = [(1, "delivery", "3"), (1, "delivery", "3"), (1, "adjustment", "-1"), (1, "surge_bonus", "2"), (2, "surge_bonus", "1"), (None, "weekly_incentive", "9"), (8, "delivery", "4")]
    payouts = spark.createDataFrame(paid, "order_id long, payout_type string, amount string").withColumn("amount", F.col("amount").cast("decimal(18,4)"))
    got = {r["order_id"]: (r["driver_payout_amount"], r["driver_surge_bonus_amount"], r["net_revenue_provisional"]) for r in after_payouts(mart, payouts).collect()}
    assert got == {1: (Decimal(5), Decimal(2), Decimal(1)), 2: (None, Decimal(1), Decimal(-1)), 3: (None, None, Decimal(5))}


def test_fulfilment_stages(spark):
    at = lambda m: dt.datetime(2025, 9, 1, 12, m, tzinfo=dt.UTC)
    orders = spark.createDataFrame([(1, at(30)), (2, at(10)), (3, None), (4, at(5))], "order_id long, cancelled_ts timestamp")
    mart = orders.select(*[c if c in orders.columns else F.lit(None).cast("double").alias(c) for c in FULFILLMENT_COLUMNS])
    audit = [(1, "COOKING", at(1)), (1, "COOKING", at(3)), (1, "READY", at(11)), (1, "ready", at(2)), (2, "READY", at(10)), (2, "ARRIVED_AT_VENDOR", at(9)), (2, "PICKED_UP", at(7)), (3, "READY", None)]
    events = spark.createDataFrame(audit, "order_id long, status string, status_ts timestamp")
    got = {r["order_id"]: tuple(r)[-3:] for r in with_stages(mart, events).collect()}
    assert got == {1: (10.0, None, True), 2: (None, -2.0, False), 3: (None, None, None), 4: (None, None, False)}
