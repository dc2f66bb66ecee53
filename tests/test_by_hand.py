"""Driver, route, forecast and audit reports on small rows, against plain Python
or results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierlake import schemas
from courierlake.operators import audits, carts, churn, dimensions, forecasts, gps, routes, settlements, statement, utilization
from courierlake.operators.components import connected_groups

START = dt.datetime(2025, 9, 1, 22, tzinfo=dt.UTC)
PINGS = "driver_id long, ping_ts timestamp, latitude decimal(18,15), longitude decimal(18,15)"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


# --- drivers -----------------------------------------------------------------------


def test_utilization_equals_a_count_of_minutes(spark):
    rng = random.Random(8)
    spans = [(1, 0, 30), (1, 30, 40), (1, 35, 38), (1, 100, 180), (1, 110, 115), (2, 50, 50), (2, 60, 40), (None, 0, 5), (3, 119, 120)]
    for _ in range(60):
        begin = rng.randrange(2500)
        spans.append((rng.randrange(1, 5), begin, begin + rng.randrange(200)))
    offers = spark.createDataFrame([(d, at(a), at(b)) for d, a, b in spans] + [(1, at(0), None)], "driver_id long, accepted_ts timestamp, dropoff_ts timestamp")
    seen = [(d, m) for d in (1, 2, 9, None) for m in range(0, 3000, 7)]
    pings = spark.createDataFrame([(d, at(m)) for d, m in seen], "driver_id long, ping_ts timestamp")
    got = {(r.driver_id, r.activity_date): r for r in utilization.utilization_daily(offers, pings).collect()}

    carried, idle = {}, {}
    for minute in range(-120, 4320):
        for d in (1, 2, 3, 4, 9):
            n = sum(who == d and a <= minute < b for who, a, b in spans)
            day = carried.setdefault((d, at(minute).date()), [0, 0])
            day[0] += n > 0
            day[1] = max(day[1], n)
            if minute % 7 == 0 and 0 <= minute < 3000 and d in (1, 2, 9):
                idle[d, at(minute).date()] = idle.get((d, at(minute).date()), 0) + 0.5 * (n == 0)
    want = {k: (busy, idle.get(k, 0), most) for k, (busy, most) in carried.items() if busy or k in idle}
    assert {k: (round(r.busy_minutes, 6), r.idle_minutes, r.max_parallel_orders) for k, r in got.items()} == want
    assert all(r.utilization == pytest.approx(r.busy_minutes / (r.busy_minutes + r.idle_minutes)) for r in got.values())


def test_routes_share_pings_and_end_at_the_order(spark):
    orders = [(1, 7, at(0), at(60)), (2, 7, at(20), at(20)), (3, 7, at(300), at(310)), (4, None, at(0), at(9)), (5, 7, at(9), at(0)), (6, 7, at(19), at(41))]
    table = spark.createDataFrame(orders, "order_id long, driver_id long, picked_up_at timestamp, delivered_at timestamp")
    place = [(0, "5.0"), (20, "5.1"), (40, "5.3"), (60, "5.0"), (61, "9"), (30, None), (31, "0"), (32, "91")]
    pings = spark.createDataFrame([(7, at(m), lat and Decimal(lat), Decimal(0)) for m, lat in place], PINGS)
    got = {r.order_id: r for r in routes.delivery_routes(table, pings).collect()}
    degree = 6_371_000 * 3.141592653589793 / 180
    assert set(got) == {1, 2, 3, 6}
    assert [got[i].ping_count for i in (1, 2, 3, 6)] == [4, 1, 0, 2]
    assert got[1].route_meters == pytest.approx(0.6 * degree) and got[1].direct_meters == pytest.approx(0, abs=1e-3)
    assert got[6].route_meters == got[6].direct_meters == pytest.approx(0.2 * degree)
    assert got[2].route_meters is None and got[3].direct_meters is None
    assert [got[i].longest_gap_seconds for i in (1, 2, 3, 6)] == [1200, 0, 600, 1200]


def test_steps_across_time_buckets(spark):
    orders = spark.createDataFrame([(1, at(0), at(20)), (1, at(5), at(15))], "driver_id long, picked_up_at timestamp, delivered_at timestamp")
    minutes = [0, 1, 3.5, 9.5, 10.5, 10.5, 12.5, 19.5, 20.5]
    pings = spark.createDataFrame([(1, at(m), Decimal(5 + i), Decimal(1)) for i, m in enumerate(minutes)], PINGS)
    steps = routes.driven_steps(orders, pings).select("a.ping_ts", "b.ping_ts").collect()
    apart = sorted((a.timestamp() / 60 % 60, (b - a).total_seconds()) for a, b in steps)
    assert apart == [(0, 60), (9.5, 60), (10.5, 120)]


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(3)
    rows, seen = [], set()
    for n in range(400):
        place = [rng.choice([None, *(Decimal(5) + Decimal(k) / 250_000 for k in range(9))]) for _ in range(2)]
        key = (rng.choice([None, 1, 2]), at(rng.randrange(3)) + dt.timedelta(seconds=rng.choice([0, 0.4, 0.9, 1, 1.3, 1.9, 2.6])), *place)
        if key not in seen:
            seen.add(key)
            rows.append(("f", n, at(rng.randrange(9)), *key))
    pings = spark.createDataFrame(rows, "source_file string, source_row_number long, ingested_at timestamp, " + PINGS)
    got = {r.source_row_number: (r.group_size, r.is_extra) for r in gps.near_copies(pings).collect()}

    def near(p, q):
        close = (a is b or None not in (a, b) and abs(a - b) <= Decimal("0.00001") for a, b in zip(p[5:], q[5:]))
        return p[3] == q[3] and abs(p[4] - q[4]) < dt.timedelta(seconds=1) and all(close)

    left, want = list(rows), {}
    while left:
        group = [left.pop()]
        for p in group:
            group += [q for q in left if near(p, q)]
            left = [q for q in left if q not in group]
        first = min(group, key=lambda r: (r[2], r[0], r[1]))
        if len(group) > 1:
            want |= {r[1]: (len(group), r is not first) for r in group}
    assert got == want and len(want) > 50
    assert gps.near_copies(pings.limit(0)).count() == 0


def test_connected_groups(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, n) for n in range(50, 99)] + [(7, 7), (300, 300)] + [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)]
    head = {n: n for pair in links for n in pair}
    for _ in head:
        for a, b in links:
            head[a] = head[b] = min(head[a], head[b])
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: h for n, h in head.items() if n in linked}


def test_first_month_and_who_left(spark):
    day = lambda n: dt.datetime(2025, 8, 1, tzinfo=dt.UTC) + dt.timedelta(days=n)
    roster = spark.createDataFrame([(d, day(0).date()) for d in (1, 2, 3)] + [(4, day(-40).date())], "driver_id long, onboarding_date date")
    hours = spark.createDataFrame([(1, day(0)), (1, day(29)), (1, day(30)), (2, day(3)), (2, day(60)), (3, day(40)), (4, day(1))], "driver_id long, hour_ts timestamp")
    offers = [(1, 10, day(1), day(1)), (1, 10, day(2), day(2)), (1, 11, day(3), None), (1, 12, day(30), day(30)), (2, 13, day(0), day(0))]
    offers = spark.createDataFrame(offers, "driver_id long, order_id long, assigned_ts timestamp, accepted_ts timestamp")
    stages = spark.createDataFrame([(10, 4.0), (11, 99.0), (13, None)], "order_id long, driver_wait_to_pickup_minutes double")
    pay = spark.createDataFrame([(1, Decimal(5), day(29.9)), (1, Decimal(-1), day(2)), (1, Decimal(7), day(30))], "driver_id long, amount decimal(18,4), paid_at timestamp")
    months = churn.first_month(roster, hours, offers, stages, pay, day(0).date(), day(9).date())
    got = {r.driver_id: tuple(r)[2:] for r in months.collect()}
    assert got == {
        1: (2, 3, 2, 4.0, Decimal(4), False),
        2: (1, 1, 1, None, Decimal(0), True),
        3: (0, 0, 0, None, Decimal(0), None),
    }
    table = {r.measure: r for r in churn.leavers_and_stayers(months).collect()}
    assert (table["offers"].mean_left, table["offers"].mean_stayed) == (1, 3)
    assert (table["avg_wait_minutes"].drivers_left, table["avg_wait_minutes"].mean_left) == (0, None)


# --- forecasts -----------------------------------------------------------------------


def test_promises_rest_on_earlier_days(spark):
    rng = random.Random(6)
    first = dt.date(2025, 9, 20)
    orders = []
    for i in range(3000):
        placed = dt.datetime(2025, 8, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=rng.randrange(55 * 1440))
        vendor = rng.choice([1, 2, 3, None])
        took = rng.choice([None, 30.0 + 10 * (vendor == 1) + rng.randrange(20)])
        orders.append((i, vendor, placed, took and placed + dt.timedelta(minutes=took), took))
    schema = "order_id long, vendor_id long, placed_ts timestamp, delivered_ts timestamp, delivery_cycle_minutes double"
    run = lambda rows: {r.order_id: r for r in forecasts.delivery_promises(spark.createDataFrame(rows, schema), first).collect()}
    got = run(orders)
    assert set(got) == {o[0] for o in orders if o[2].date() >= first}
    slow, others = ([got[o[0]].promised_eta_minutes for o in orders if o[0] in got and (o[1] == 1) == x] for x in (True, False))
    assert min(slow) > max(others) - 3 and sum(slow) / len(slow) > sum(others) / len(others) + 5
    # Another course of everything that ends on or after a day leaves its promises.
    day = dt.datetime(2025, 9, 21, tzinfo=dt.UTC)
    changed = run([o if o[3] and o[3] < day else (*o[:3], day + dt.timedelta(days=9), 12960.0) for o in orders if o[2] < day + dt.timedelta(days=1)])
    assert len(changed) > 50 and all(r.promised_eta_minutes == pytest.approx(got[i].promised_eta_minutes) for i, r in changed.items())
    # Alone, a vendor's order is promised the plain median of the days before.
    sole = [(1, 5, at(0), at(31), 31.0), (2, 5, at(0), at(35), 35.0), (3, 5, day, None, None), (4, 5, day + dt.timedelta(days=40), None, None)]
    assert {i: r.promised_eta_minutes for i, r in run(sole).items()} == {3: 33.0, 4: 45.0}


def test_later_orders_do_not_change_a_forecast(spark):
    rng = random.Random(5)
    first, last = dt.date(2025, 9, 20), dt.date(2025, 9, 22)
    placed = [(rng.choice("AAB"), dt.datetime(2025, 8, 20, 12, tzinfo=dt.UTC) + dt.timedelta(hours=rng.randrange(34 * 24))) for _ in range(900)]
    table = lambda rows: spark.createDataFrame(rows, "area string, placed_ts timestamp")
    run = lambda rows: {(r.area, r.hour_ts): r for r in forecasts.demand_forecast(table(rows), first, last).collect()}
    whole = run(placed)
    assert len(whole) == 2 * 3 * 24 and all(r.forecast_orders >= 0 for r in whole.values())
    day = dt.datetime(2025, 9, 21, tzinfo=dt.UTC)
    assert sum(r.actual_orders for r in whole.values()) == sum(first <= t.date() <= last for _, t in placed)
    cut = run([p for p in placed if p[1] < day] + [("B", day)] * 500)
    upto = [k for k in whole if k[1] <= day.replace(tzinfo=None) + dt.timedelta(hours=23)]
    assert len(upto) == 96 and all(whole[k].forecast_orders == pytest.approx(cut[k].forecast_orders) for k in upto)
    assert any(whole[k].forecast_orders != cut[k].forecast_orders for k in whole if k not in upto)
    # Nothing known yet: nothing expected.
    assert {r.forecast_orders for r in run([("A", day)]).values() if r.hour_ts < day.replace(tzinfo=None)} == {0.0}


# --- orders, places and money --------------------------------------------------------


def test_cart_layouts(spark):
    texts = [
        '{"items": [{"price": 1, "Größe": null}, {"price": "2"}], "a": {"b": [[true]]}}',
        ' {"a":{"b":[]},\n"items":[]} ',
        "{}",
        # Not one complete JSON object; made up for the test.
        '{"items": [', "[1]", "NaN", '{"x": NaN}', "", None, '{"a":1} {"b":2}',
    ]
    rows = [(t, dt.datetime(2025, 9, i + 1, tzinfo=dt.UTC) if i != 1 else None) for i, t in enumerate(texts)]
    got = {(r.path, r.value_type): (r.orders, r.first_day, r.order_share) for r in carts.cart_layouts(spark.createDataFrame(rows, "order_details string, created_at timestamp")).collect()}
    one = (1, dt.date(2025, 9, 1), 1 / 3)
    assert got == {
        ("items", "array"): (2, dt.date(2025, 9, 1), 2 / 3), ("items[]", "object"): one, ("items[].price", "number"): one,
        ("items[].price", "string"): one, ("items[].Größe", "null"): one, ("a", "object"): (2, dt.date(2025, 9, 1), 2 / 3),
        ("a.b", "array"): (2, dt.date(2025, 9, 1), 2 / 3), ("a.b[]", "array"): one, ("a.b[][]", "boolean"): one,
    }
    deep = json.loads("[" * 500 + "]" * 500)
    assert len(carts.cart_paths(json.dumps({"k": deep}))) == 500


def test_spelling_suggestions(spark):
    known = [("osu", 1, "Osu"), ("east legon", 2, "East Legon"), ("e legon", 2, "East Legon"), ("ose", 3, "Ose")]
    spellings = spark.createDataFrame(known, "spelling string, geo_area_id long, neighborhood_canonical string")
    texts = spark.createDataFrame([(t,) for t in ["EAST-LEGON", " eastlegon ", "osx", "Osu", None, "!", "harbour", "osuu"]], "t string")
    got = {r.spelling_key: tuple(r)[1:] for r in dimensions.spelling_suggestions([texts, texts.limit(0)], spellings).collect()}
    assert got == {
        "eastlegon": (2, 1, 2, "East Legon"),
        "osx": (1, 1, None, None),  # as near to Osu as to Ose
        "osuu": (1, 1, 1, "Osu"),
        "harbour": (1, 6, None, None),
    }


def test_payout_findings_and_orphans(spark):
    orders = spark.createDataFrame([(i, 7 if i != 5 else None, at(0) if i != 2 else None) for i in range(1, 8)], "order_id long, driver_id long, delivered_at timestamp")
    pay = [(1, 7, "delivery"), (2, 7, "delivery"), (4, 8, "delivery"), (4, 7, "delivery"), (5, 7, "delivery"), (6, 7, "delivery"), (6, 7, "delivery"), (7, 7, "Delivery"), (9, 7, "delivery"), (None, 7, "delivery")]
    payouts = spark.createDataFrame([(*p, Decimal(2)) for p in pay], "order_id long, driver_id long, payout_type string, amount decimal(18,4)")
    got = {r.order_id: (r.finding, r.paid_amount) for r in audits.payout_reconciliation(orders, payouts).collect()}
    assert got == {
        1: ("PAID", 2), 2: ("NOT_DELIVERED", 2), 3: ("UNPAID", 0), 4: ("OTHER_DRIVER", 4), 5: ("OTHER_DRIVER", 2),
        6: ("PAID_TWICE", 4), 7: ("UNPAID", 0), 9: ("UNKNOWN_ORDER", 2),
    }
    assert tuple(audits.orphan_keys(payouts, "order_id", orders.union(orders)).first()) == (10, 1, 1, 1)
    assert tuple(audits.orphan_keys(payouts.limit(0), "order_id", orders).first()) == (0, 0, 0, 0)


def test_income_statement(spark):
    month = lambda m: dt.datetime(2025, m, 3, tzinfo=dt.UTC)
    orders = frame(spark, schemas.ORDER_SNAPSHOT, [
        {"order_id": 1, "created_at": month(8), "delivered_at": month(9), "delivery_fee": Decimal(4), "discount_amount": Decimal(1)},
        {"order_id": 2, "created_at": month(8), "delivered_at": month(8), "cancelled_at": month(8), "delivery_fee": Decimal(100)},
    ])
    commissions = spark.createDataFrame([(dt.date(2025, 8, 1), Decimal(6)), (dt.date(2025, 8, 1), None)], "month date, commission_amount decimal(18,4)")
    line = {"settlement_date": "2025-09-05", "transaction_type": "charge", "processor_fee": "1.5", "amount_net": "9", "source_file": "a", "source_row_number": 1, "ingested_at": month(9)}
    lines = frame(spark, schemas.SETTLEMENT_LINES_RAW, [
        line, line | {"source_file": "again", "ingested_at": month(11)},
        line | {"source_row_number": 2, "amount_net": "-2", "settlement_date": "soon"},
        line | {"source_row_number": 2, "amount_net": "-2", "settlement_date": "soon", "source_file": "again", "ingested_at": month(11)},
    ])
    payouts = frame(spark, schemas.DRIVER_PAYOUTS, [{"payout_id": i, "amount": Decimal(3), "paid_at": month(10)} for i in (1, 2)])
    clawbacks = frame(spark, schemas.VENDOR_CLAWBACKS, [{"clawback_id": i, "vendor_id": 1, "amount": Decimal(5), "recovered_at": month(10)} for i in (1, 2)])
    got = {r.month.month: tuple(map(float, r[1:])) for r in statement.monthly_income_statement(orders, commissions, lines, payouts, clawbacks).collect()}
    assert got == {8: (6, 4, 1, 0, 0, 0, 0, 9), 9: (0, 0, 0, 0, 3, 2, 0, -5), 10: (0, 0, 0, 6, 0, 0, 5, -1)}


def test_amounts_that_lost_their_sign(spark):
    line = {"source_file": "a", "settlement_date": "2025-09-05", "ingested_at": at(0)}
    rows = [
        line | {"source_row_number": 1, "amount_gross": "(45.00)", "processor_fee": "GHS (1.00)", "amount_net": "(45.00)"},
        line | {"source_row_number": 2, "amount_gross": "(1.2.3)", "processor_fee": "(-1)", "amount_net": "45 (net)"},
    ]
    cleaned = settlements.clean_settlements(frame(spark, schemas.SETTLEMENT_LINES_RAW, rows))
    got = sorted((r.source_row_number, r.field, r.raw_value) for r in settlements.parse_rejects(cleaned).collect())
    assert got == [(1, "amount_sign", "(45.00)"), (1, "amount_sign", "(45.00)"), (1, "amount_sign", "GHS (1.00)"), (2, "amount_gross", "(1.2.3)")]
