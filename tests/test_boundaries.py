"""Boundary cases on small hand-built rows, one per rule of the staging and
mart operators. All rows here (orders, pings, settlement lines, sheet rows,
carts) are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierlake import schemas
from courierlake.functions import commission_rate, haversine_m, iso_instant, plain_key
from courierlake.operators import drivers, fulfillment, gps, orders, profitability, settlements, vendors

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# --- parsing ---------------------------------------------------------------------


def test_iso_instant_accepts_only_iso_8601(spark):
    values = [
        "2024-01-01T23:30:00-02:00",
        "2025-09-14T10:22:31Z",
        "2025-09-14 10:22:31",
        "2025-09-14T10:22:31.250+00:00",
        "1757845351",
        "junk",
        "2025-02-30T00:00:00Z",
        "",
        None,
        "2025-09-14",
        "2025-09-14T10:22Z",
    ]
    got = one_col(spark, values, iso_instant)
    assert got[0] == dt.datetime(2024, 1, 2, 1, 30)
    assert got[1] == dt.datetime(2025, 9, 14, 10, 22, 31)
    assert got[2] == dt.datetime(2025, 9, 14, 10, 22, 31)
    assert got[3] == dt.datetime(2025, 9, 14, 10, 22, 31, 250000)
    assert got[4:] == [None] * 7


def test_commission_rules(spark):
    values = ["20%", "0.2", "20", "1", "0.2%", "Twenty", ".2", "%", "", None, " 20 % ", "tbc%", "20.0%", "25"]
    got = one_col(spark, values, commission_rate)
    want = ["0.200000", "0.200000", "0.200000", "1.000000", "0.002000", None, None, None, None, None,
            "0.200000", None, "0.200000", "0.250000"]
    assert [None if g is None else str(g) for g in got] == want


def test_neighbourhood_key(spark):
    got = one_col(spark, ["E. Legon", "East-Legon", None, "  East Legon ", "Osu!"], plain_key)
    assert got == ["e legon", "eastlegon", "", "east legon", "osu"]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(5.6, -0.2, 5.60044, -0.2), (5.6, -0.2, 5.60045, -0.2), (None, -0.2, 5.6, -0.2)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(48.93, abs=0.01)
    assert got[1] == pytest.approx(50.04, abs=0.01)
    assert got[2] is None


# --- pings -----------------------------------------------------------------------


def raw_ping(driver=1, t="2025-09-14T10:00:00Z", lat="5.603711", lon="-0.2", battery="80", f="a", n=1, at="2025-09-14T11:00:00"):
    return {"driver_id": driver, "ping_ts": t, "latitude": lat, "longitude": lon, "battery_level": battery,
            "source_file": f, "source_row_number": n, "ingested_at": ts(at) if at else None}


def test_dedup_keeps_first_load_and_rounds_half_away(spark):
    rows = [
        raw_ping(lat="5.603714", f="b", n=1, at="2025-09-14T12:00:00"),
        raw_ping(lat="5.603711", f="a", n=1, at="2025-09-14T11:00:00"),
        raw_ping(lat="5.603715", f="c", n=1, at="2025-09-14T11:00:00"),
        raw_ping(lat="5.603713", f="d", n=1, at=None),
        raw_ping(t="2024-01-01T23:30:00-02:00", battery="", f="e", n=1),
        raw_ping(t=None, f="f", n=1),
    ]
    out = gps.dedup_pings(gps.clean_pings(frame(spark, schemas.GPS_PINGS_RAW, rows))).collect()
    by_file = {r["source_file"]: r for r in out}
    assert set(by_file) == {"a", "c", "e"}
    assert by_file["a"]["latitude"] == Decimal("5.603711000000000")
    assert by_file["e"]["event_date"] == dt.date(2024, 1, 2)
    assert by_file["e"]["battery_level"] is None


def test_ping_rejects_reasons(spark):
    rows = [
        raw_ping(t=None, n=1),
        raw_ping(t="yesterday", n=2),
        raw_ping(lat="181.5", n=3),
        raw_ping(lat="5,6", n=4),
        raw_ping(lat="", n=5),
        raw_ping(driver=None, n=6),
        raw_ping(n=7),
    ]
    got = {r["source_row_number"]: r["reason"] for r in gps.ping_rejects(gps.type_with_rejects(frame(spark, schemas.GPS_PINGS_RAW, rows))).collect()}
    assert got == {1: "NULL_TIME", 2: "BAD_TIME", 3: "BAD_COORDINATE", 4: "BAD_COORDINATE", 5: "NULL_COORDINATE", 6: "NULL_DRIVER"}


# --- settlements -----------------------------------------------------------------


def raw_line(n, ref="7", gross="50.00", fee="1.00", net="44.00", ttype="charge", date="2025-09-15", txn=None):
    return {"settlement_date": date, "reference_id": ref, "transaction_id": txn or f"T{n}", "transaction_type": ttype,
            "currency": "GHS", "amount_gross": gross, "processor_fee": fee, "amount_net": net,
            "source_file": "w1.csv", "source_row_number": n, "ingested_at": ts("2025-09-15T09:00:00")}


def test_settlement_cleaning_rules(spark):
    rows = [
        raw_line(1, ref=" #ab 12 ", gross="GHS 1,250.50"),
        raw_line(2, ref="##1", gross="(45.00)"),
        raw_line(3, ref="#", gross="n/a", net="1.2.3"),
        raw_line(4, ttype="Partial REFUND"),
        raw_line(5, net="-3.00"),
        raw_line(6, ttype=None, gross=None, fee=None, net=None, date="15/09/2025"),
    ]
    got = {r["source_row_number"]: r for r in settlements.clean_settlements(frame(spark, schemas.SETTLEMENT_LINES_RAW, rows)).collect()}
    assert got[1]["reference_clean"] == "AB12" and got[1]["gross_amount"] == Decimal("1250.5000")
    assert got[2]["reference_clean"] == "#1" and got[2]["gross_amount"] == Decimal("45.0000")
    assert got[3]["reference_clean"] is None and got[3]["gross_amount"] is None and got[3]["net_amount"] is None
    assert [got[i]["is_refund"] for i in (1, 4, 5, 6)] == [False, True, True, False]
    assert got[6]["settlement_date"] is None
    assert len({r["settlement_line_id"] for r in got.values()}) == 6


def order_row(order_id, subtotal="40", fee="10", **kw):
    base = {"order_id": order_id, "customer_id": 1, "vendor_id": 1, "driver_id": 1, "created_at": ts("2025-09-14T10:00:00"),
            "status": "DELIVERED", "subtotal_amount": Decimal(subtotal) if subtotal else None,
            "delivery_fee": Decimal(fee) if fee else None}
    base.update(kw)
    return base


def test_settlement_match_and_discrepancies(spark):
    orders_df = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(7)])
    lines = [raw_line(1, ref="7", gross="45", net="44"), raw_line(2, ref="007"), raw_line(3, ref="7", net="-3", ttype="refund"),
             raw_line(4, ref=None)]
    fact = settlements.match_settlements(settlements.clean_settlements(frame(spark, schemas.SETTLEMENT_LINES_RAW, lines)), orders_df)
    got = {r["source_row_number"]: r for r in fact.collect()}
    assert got[1]["match_status"] == "MATCHED" and got[1]["gross_discrepancy_amount"] == Decimal("5.0000")
    assert got[1]["net_discrepancy_amount"] == Decimal("6.0000")
    assert got[2]["match_status"] == "NO_ORDER_MATCH" and got[2]["order_id"] is None
    assert got[3]["match_status"] == "MATCHED" and got[3]["gross_discrepancy_amount"] is None
    assert got[4]["match_status"] == "NO_REFERENCE" and got[4]["match_confidence"] == "NONE"


def test_profitability_without_lines_and_refund_only(spark):
    orders_df = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(1), order_row(2)])
    lines = [raw_line(1, ref="2", gross="-10", net="-10", ttype="refund")]
    fact = settlements.match_settlements(settlements.clean_settlements(frame(spark, schemas.SETTLEMENT_LINES_RAW, lines)), orders_df)
    prof = {r["order_id"]: r for r in profitability.order_profitability(orders.fact_order(orders_df), fact).collect()}
    assert prof[1]["app_vs_settlement_net_diff"] is None and prof[1]["net_revenue_provisional"] == Decimal("0.0000")
    assert prof[1]["matched_settlement_lines"] is None
    assert prof[2]["settled_net_amount"] == Decimal("0.0000") and prof[2]["net_revenue_provisional"] == Decimal("-10.0000")
    assert prof[2]["app_vs_settlement_net_diff"] == Decimal("50.0000")


# --- vendors ---------------------------------------------------------------------


def sheet_row(vid, at, n, neighborhood="East Legon", commission="20%", cuisine="Pizza"):
    return {"vendor_id": vid, "vendor_name": f"V{vid}", "cuisine_type": cuisine, "commission_rate": commission,
            "neighborhood": neighborhood, "updated_at": ts(at), "source_file": f"sheet-{at}", "source_row_number": n,
            "ingested_at": ts(at)}


def test_scd2_change_types_and_rebuild_equals_replay(spark):
    s1, s2, s3, s4 = "2025-07-07T00:00:00", "2025-07-28T00:00:00", "2025-08-18T00:00:00", "2025-09-08T00:00:00"
    rows = [
        sheet_row(1, s1, 1), sheet_row(2, s1, 2), sheet_row(3, s1, 3),
        sheet_row(1, s2, 1), sheet_row(2, s2, 2, neighborhood="E. Legon"),
        sheet_row(1, s3, 1), sheet_row(2, s3, 2, neighborhood="E. Legon"),
        sheet_row(1, s4, 1), sheet_row(2, s4, 2, neighborhood="E. Legon"), sheet_row(3, s4, 3),
    ]
    cleaned = vendors.clean_vendor_sheet(frame(spark, schemas.VENDOR_SHEET, rows))
    dim = vendors.empty_dimension(spark)
    log = []
    for at in (s1, s2, s3, s4):
        changes = vendors.sync_changes(dim, cleaned.filter(F.col("ingested_at") == F.lit(ts(at))), ts(at))
        changes = spark.createDataFrame(changes.collect(), changes.schema)
        log += [(at, r["vendor_id"], r["change_type"]) for r in changes.collect()]
        dim = vendors.apply_changes(dim, changes)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert sorted(log) == sorted([
        (s1, 1, "NEW"), (s1, 2, "NEW"), (s1, 3, "NEW"),
        (s2, 2, "CHANGED"), (s2, 3, "DEACTIVATED"),
        (s4, 3, "REACTIVATED"),
    ])
    replayed = sorted(tuple(r) for r in dim.select(*vendors.DIM_COLUMNS).collect())
    rebuilt = sorted(tuple(r) for r in vendors.rebuild_dimension(cleaned).select(*vendors.DIM_COLUMNS).collect())
    assert replayed == rebuilt
    current = [r for r in replayed if r[vendors.DIM_COLUMNS.index("is_current")]]
    assert len(current) == 3


# --- ghosting, weekly scorecard, fulfilment, pricing ----------------------------


def test_ghosting_window_and_threshold(spark):
    acc = ts("2025-09-14T23:55:00")
    audit = frame(spark, schemas.STATUS_AUDIT, [
        {"order_id": o, "status": "ACCEPTED", "status_ts": acc, "ingested_at": acc, "source_file": "x"} for o in (1, 2, 3, 4)
    ] + [{"order_id": 5, "status": "ACCEPTED", "status_ts": None, "ingested_at": acc, "source_file": "x"}])
    snap = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(o, driver_id=o) for o in (1, 2, 3, 4, 5)])

    def p(driver, minutes, lat, lon=Decimal("-0.2")):
        return (driver, acc + dt.timedelta(minutes=minutes), lat, lon)

    pings = spark.createDataFrame([
        p(1, 0, Decimal("5.6")), p(1, 9.99, Decimal("5.60044")), p(1, 10, Decimal("5.7")),      # low: 48.9 m
        p(2, 0, Decimal("5.6")), p(2, 9, Decimal("5.60045")),                                   # moved: 50.04 m, across midnight
        p(3, 0, Decimal("5.6")), p(3, 5, None),                                                 # NULL endpoint: MOVED
        p(4, 10, Decimal("5.6")),                                                               # exactly +10: outside
    ], "driver_id bigint, ping_ts timestamp, latitude decimal(18,15), longitude decimal(18,15)")
    got = {r["order_id"]: r for r in drivers.driver_ghosting(orders.fact_order(snap), audit, pings).collect()}
    assert got[1]["ping_count"] == 2 and got[1]["ghosting_status"] == "LOW_MOVEMENT_<=50M"
    assert got[2]["ghosting_status"] == "MOVED" and got[2]["is_ghosting_candidate"] is False
    assert got[3]["movement_meters"] is None and got[3]["ghosting_status"] == "MOVED"
    assert got[4]["ghosting_status"] == "NO_GPS_AFTER_ACCEPTED" and got[4]["ping_count"] == 0
    assert got[5]["ghosting_status"] == "NO_ACCEPTED_EVENT" and got[5]["is_ghosting_candidate"] is None


def test_weekly_status_rules(spark):
    monday = dt.datetime(2025, 9, 8, tzinfo=UTC)
    hours = [(monday + dt.timedelta(hours=h), 1, 1) for h in range(10)] + [(monday + dt.timedelta(hours=h), 2, 1) for h in range(9)]
    avail = spark.createDataFrame(hours, "hour_ts timestamp, driver_id bigint, ping_count bigint")
    sunday = monday + dt.timedelta(days=6, hours=23)
    ghost = [(d, sunday, c) for d in (1, 2) for c in (True, False, False, False, False)]
    g = spark.createDataFrame(ghost, "driver_id bigint, accepted_ts timestamp, is_ghosting_candidate boolean")
    got = {r["driver_id"]: r for r in drivers.behavior_weekly(avail, g).collect()}
    assert got[1]["week_start_date"] == dt.date(2025, 9, 8)
    assert got[1]["driver_week_status"] == "HIGH_GHOSTING" and got[1]["ghosting_rate"] == pytest.approx(0.2)
    assert got[2]["driver_week_status"] == "OK"


def test_fulfilment_buckets(spark):
    t0 = ts("2025-09-14T10:00:00")
    rows = [order_row(i, created_at=t0, delivered_at=t0 + d) for i, d in
            enumerate([dt.timedelta(minutes=45), dt.timedelta(minutes=45, seconds=1), dt.timedelta(minutes=60),
                       dt.timedelta(minutes=-5)], start=1)]
    rows.append(order_row(5, created_at=t0))
    snap = frame(spark, schemas.ORDER_SNAPSHOT, rows)
    audit = frame(spark, schemas.STATUS_AUDIT, [])
    got = {r["order_id"]: r for r in fulfillment.ops_fulfillment(orders.fact_order(snap), audit, vendors.empty_dimension(spark)).collect()}
    assert (got[1]["is_late_delivery_45m"], got[1]["delivery_time_bucket"]) == (False, "31-45")
    assert (got[2]["is_late_delivery_45m"], got[2]["delivery_time_bucket"]) == (True, "46-60")
    assert got[3]["delivery_time_bucket"] == "46-60"
    assert got[4]["delivery_time_bucket"] == "0-30" and got[4]["delivery_cycle_minutes"] == pytest.approx(-5)
    assert got[5]["is_late_delivery_45m"] is None and got[5]["delivery_time_bucket"] == "UNKNOWN"


@pytest.mark.parametrize(
    "placed,late,drivers_,want",
    [(4, 0, 0, "LOW_VOLUME"), (5, 0, 0, "NO_SUPPLY"), (10, 3, 5, "SERVICE_DEGRADED"), (10, 2, 5, "DRIVER_SCARCITY"), (10, 2, 6, "NORMAL")],
)
def test_surge_signal(spark, placed, late, drivers_, want):
    df = spark.createDataFrame([(placed, late, drivers_)], "p bigint, l bigint, d bigint")
    assert df.select(fulfillment.surge_signal(F.col("p"), F.col("l"), F.col("d"))).first()[0] == want


# --- status events -----------------------------------------------------------------


def test_status_events_from_orders(spark):
    t0 = ts("2025-09-14T10:00:00")
    snap = frame(spark, schemas.ORDER_SNAPSHOT, [
        order_row(1, created_at=t0),
        order_row(2, created_at=t0, delivered_at=t0, cancelled_at=t0),
        order_row(3, created_at=None),
    ])
    got = orders.status_events_from_orders(snap).groupBy("order_id").count().collect()
    assert {r["order_id"]: r["count"] for r in got} == {1: 1, 2: 3}


def test_order_items_three_shapes(spark):
    blobs = [
        '{"items":[{"name":" Jollof ","qty":2,"price":12.5,"mods":["x"]}]}',
        '{"cart":{"lines":[{"item_name":"Fish","quantity":"3","unit_price":"4.00","customizations":[{"label":"hot"}]}]}}',
        '{"line_items":[{"title":"Kelewele","qty":1,"price":{"amount":650,"minor_units":true},"options":[],"discount":{"amount":50}}]}',
        '{"items":[{"name":"cut',  # deliberately truncated blob, made up for the test
        "{}",
        None,
    ]
    snap = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(i, order_details=b) for i, b in enumerate(blobs, start=1)])
    got = {r["order_id"]: r for r in orders.order_items(snap).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["item_name"], got[1]["quantity"], got[1]["unit_price"], got[1]["options"]) == ("jollof", 2, Decimal("12.5000"), ["x"])
    assert (got[2]["quantity"], got[2]["unit_price"], got[2]["options"]) == (3, Decimal("4.0000"), ["hot"])
    assert (got[3]["unit_price"], got[3]["item_discount"]) == (Decimal("6.5000"), Decimal("0.5000"))



def test_ghosting_endpoint_ties_take_smaller_latitude(spark):
    acc = ts("2025-09-14T10:00:00")
    audit = frame(spark, schemas.STATUS_AUDIT, [{"order_id": 1, "status": "ACCEPTED", "status_ts": acc, "ingested_at": acc, "source_file": "x"}])
    snap = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(1, driver_id=9)])
    later = acc + dt.timedelta(minutes=5)
    pings = spark.createDataFrame(
        [(9, acc, Decimal("5.61"), Decimal("-0.2")), (9, acc, Decimal("5.60"), Decimal("-0.2")),
         (9, later, Decimal("5.62"), Decimal("-0.2")), (9, later, Decimal("5.60"), Decimal("-0.2")),
         (9, later, None, Decimal("-0.2"))],
        "driver_id bigint, ping_ts timestamp, latitude decimal(18,15), longitude decimal(18,15)",
    )
    row = drivers.ghosting_windows(orders.fact_order(snap), audit, pings).first()
    assert row["_first"]["lat"] == Decimal("5.600000000000000")
    assert row["_last"]["lat"] == Decimal("5.600000000000000")
    assert row["ping_count"] == 5


def test_opt_in_variants(spark, scratch_dir):
    from courierlake.plans.gps import RejectedRowsError, load_pings

    acc = ts("2025-09-14T10:00:00")
    audit = frame(spark, schemas.STATUS_AUDIT, [{"order_id": 1, "status": "ACCEPTED", "status_ts": acc, "ingested_at": acc, "source_file": "x"}])
    snap = frame(spark, schemas.ORDER_SNAPSHOT, [order_row(1, driver_id=9), order_row(2, driver_id=9), order_row(3, driver_id=None)])
    pings = spark.createDataFrame([], "driver_id bigint, ping_ts timestamp, latitude decimal(18,15), longitude decimal(18,15)")
    fact = orders.fact_order(snap)
    assert drivers.driver_ghosting(fact, audit, pings).count() == 1
    got = {r["order_id"]: r["ghosting_status"] for r in drivers.driver_ghosting(fact, audit, pings, include_unaccepted=True).collect()}
    assert got == {1: "NO_GPS_AFTER_ACCEPTED", 2: "NO_ACCEPTED_EVENT"}

    s1, s2 = "2025-07-07T00:00:00", "2025-07-28T00:00:00"
    sheet = frame(spark, schemas.VENDOR_SHEET, [sheet_row(1, s1, 1), sheet_row(2, s1, 2), sheet_row(2, s2, 2)])
    dim = vendors.rebuild_dimension(vendors.clean_vendor_sheet(sheet))
    plain = {r["vendor_id"]: r for r in vendors.current_versions(dim).collect()}
    carried = {r["vendor_id"]: r for r in vendors.current_versions(dim, carry_forward=True).collect()}
    assert plain[1]["neighborhood_canonical"] is None and plain[1]["is_active"] is False
    assert carried[1]["neighborhood_canonical"] == "east legon" and carried[1]["is_active"] is False
    assert carried[2]["neighborhood_canonical"] == plain[2]["neighborhood_canonical"] == "east legon"

    raw = frame(spark, schemas.GPS_PINGS_RAW, [raw_ping(n=1), raw_ping(t="junk", n=2)])
    with pytest.raises(RejectedRowsError):
        load_pings(spark, raw, f"{scratch_dir}/fact", f"{scratch_dir}/rejects", strict=True)
    report = load_pings(spark, raw, f"{scratch_dir}/fact2", f"{scratch_dir}/rejects2")
    assert report["rejected_time"] == 1 and spark.read.parquet(f"{scratch_dir}/fact2").count() == 1
