"""The reusable patterns against brute force: the bucketed interval join,
distributed exact percentiles, approximate distinct drivers, approximate
quantiles, and the file readers' lineage."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlake.operators.intervals import pings_in_window
from courierlake.operators.quantiles import exact_percentile
from courierlake.plans import drivers as driver_jobs
from courierlake.plans import fulfillment as fulfillment_jobs
from courierlake.plans import gps as gps_jobs
from courierlake.plans.common import Staged
from courierlake.sources import read_gps_json, read_settlement_csv

UTC = dt.timezone.utc


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_interval_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 9, 14, 23, 0, tzinfo=UTC)
    anchors = [(i, rnd.choice([1, 2, 3, None]), base + dt.timedelta(seconds=rnd.randrange(0, 7200))) for i in range(60)]
    anchors.append((99, 1, None))
    pings = [(rnd.choice([1, 2, 3, None]), base + dt.timedelta(seconds=rnd.randrange(-600, 8400))) for _ in range(400)]
    # pings exactly at an acceptance and exactly ten minutes after it
    pings += [(a[1], a[2]) for a in anchors[:5] if a[2]] + [(a[1], a[2] + dt.timedelta(minutes=10)) for a in anchors[:5] if a[2]]
    a_df = spark.createDataFrame(anchors, "order_id bigint, driver_id bigint, accepted_ts timestamp")
    p_df = spark.createDataFrame(
        [(d, t, 5.6, -0.2) for d, t in pings], "driver_id bigint, ping_ts timestamp, latitude double, longitude double"
    )
    got = sorted((r["order_id"], r["ping_ts"]) for r in pings_in_window(a_df, p_df, "accepted_ts", 10).collect())
    want = sorted(
        (o, t.replace(tzinfo=None))
        for o, d, s in anchors
        for pd, t in pings
        if d is not None and s is not None and pd == d and s <= t < s + dt.timedelta(minutes=10)
    )
    assert got == want


@pytest.mark.parametrize("p", [0.5, 0.9, 0.0, 1.0])
def test_exact_percentile_equals_numpy(spark, p):
    rnd = random.Random(3)
    rows = [("hot", rnd.gauss(0, 5)) for _ in range(3000)]  # one group holds most rows
    rows += [(g, rnd.uniform(-3, 3)) for g in ("a", "b", None) for _ in range(rnd.randrange(1, 40))]
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["percentile"] for r in exact_percentile(df, ["g"], "v", p).collect()}
    for g in ("hot", "a", "b", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-12)


def test_approx_active_drivers_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    approx = driver_jobs.approx_active_drivers_hourly(spark, tables).alias("a")
    s = Staged(spark, tables)
    from courierlake.operators.drivers import home_areas

    areas = home_areas(s.t.driver_roster, s.t.area_spellings).select("driver_id", F.col("home_area_canonical").alias("nc"))
    exact = (
        s.pings.filter(F.col("driver_id").isNotNull())
        .join(areas, "driver_id", "left")
        .groupBy(F.date_trunc("hour", "ping_ts").alias("hour_ts"), "nc")
        .agg(F.count_distinct("driver_id").alias("n"))
        .alias("e")
    )
    j = exact.join(
        approx, (F.col("e.hour_ts") == F.col("a.hour_ts")) & F.col("e.nc").eqNullSafe(F.col("a.neighborhood_canonical")), "full"
    ).collect()
    assert all(r["n"] is not None and r["approx_drivers"] is not None for r in j)
    ok = sum(abs(r["approx_drivers"] - r["n"]) <= 0.05 * r["n"] for r in j)
    assert ok >= 0.95 * len(j)


def test_delivery_time_quantiles_rank_tolerance(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = fulfillment_jobs.delivery_time_quantiles(spark, tables).collect()
    f = Staged(spark, tables).fulfillment.filter(F.col("delivery_cycle_minutes").isNotNull())
    from courierlake.functions import week_start

    groups = {}
    for r in f.select("neighborhood_canonical", week_start("placed_ts").alias("w"), "delivery_cycle_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["neighborhood_canonical"], r["week_start_date"])])
        n = len(vals)
        assert r["orders"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            target = -(-int(q * 100) * n // 100)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= tol for k in ranks)


def test_partition_refresh_resumes_and_leaves_other_partitions(spark, data_dir, scratch_dir):
    from courierlake.operators.incremental import PingPartitionStore
    from courierlake.schemas import GPS_PINGS_RAW

    raw = spark.read.schema(GPS_PINGS_RAW).parquet(f"{data_dir}/sf0.001/gps_pings_raw.parquet")
    loads = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    cut = loads[len(loads) // 2]
    store = PingPartitionStore(spark, f"{scratch_dir}/store")
    store.refresh_all(raw.filter(F.col("ingested_at") <= F.lit(cut)), loads_per_batch=40)
    fact_dir = f"{scratch_dir}/store/ping_fact"
    before = {d: sorted(os.listdir(os.path.join(fact_dir, d))) for d in os.listdir(fact_dir) if d.startswith("event_date=")}
    # the rest of the loads, as a restart over the whole log
    store.refresh_all(raw, loads_per_batch=40)
    store.refresh_all(raw, loads_per_batch=40)
    later = raw.filter(F.col("ingested_at") > F.lit(cut))
    touched = {f"event_date={r[0]}" for r in gps_jobs.gps.clean_pings(later).select("event_date").distinct().collect()}
    for d, files in before.items():
        if d not in touched:
            assert sorted(os.listdir(os.path.join(fact_dir, d))) == files
    full = gps_jobs.gps.dedup_pings(gps_jobs.gps.clean_pings(raw))
    cols = ["driver_id", "ping_ts", "source_file", "source_row_number"]
    assert sorted(store.fact().select(*cols).collect(), key=_key) == sorted(full.select(*cols).collect(), key=_key)


def test_json_and_csv_readers_keep_lineage(spark, scratch_dir):
    # The landed ping batch and settlement drops below are made up for the test.
    landing = f"{scratch_dir}/gps"
    os.makedirs(landing)
    with open(f"{landing}/2025-09-14T10.json", "w") as fh:
        for i, t in enumerate(["2025-09-14T10:00:00Z", "junk", "2025-09-14T10:00:30Z"]):
            fh.write(json.dumps({"driver_id": 7, "ping_ts": t, "latitude": 5.6, "longitude": "-0.2", "battery_level": 80}) + "\n")
    pings = read_gps_json(spark, landing, ingested_at="2025-09-14 11:00:00").orderBy("source_row_number").collect()
    assert [r["source_row_number"] for r in pings] == [1, 2, 3]
    assert pings[0]["source_file"] == "2025-09-14T10.json" and pings[0]["latitude"] == "5.6"
    assert pings[0]["ingested_at"] == dt.datetime(2025, 9, 14, 11, 0)

    drop = f"{scratch_dir}/settle"
    os.makedirs(drop)
    header = "settlement_date,reference_id,transaction_id,transaction_type,currency,amount_gross,processor_fee,amount_net,original_reference\n"
    for name in ("acct_2025-09-15.csv", "payout_report_15092025.csv"):
        with open(f"{drop}/{name}", "w") as fh:
            fh.write(header + '2025-09-15,#7,T1,charge,GHS,"GHS 1,250.50",0.50,1250.00,\n2025-09-15,8,T2,refund,GHS,(3.00),0,(3.00),T0\n')
    lines = read_settlement_csv(spark, drop).collect()
    assert sorted((r["source_file"], r["source_row_number"]) for r in lines) == [
        ("acct_2025-09-15.csv", 1), ("acct_2025-09-15.csv", 2), ("payout_report_15092025.csv", 1), ("payout_report_15092025.csv", 2)
    ]
    assert {r["amount_gross"] for r in lines} == {"GHS 1,250.50", "(3.00)"}


def test_group_row_number_equals_window(spark):
    from pyspark.sql import Window

    from courierlake.operators.ranking import group_row_number

    rnd = random.Random(11)
    rows = [("hot", rnd.randrange(10**6), i) for i in range(5000)]
    rows += [(rnd.choice(["a", "b", None]), rnd.randrange(100), i) for i in range(5000, 5300)]
    df = spark.createDataFrame(rows, "k string, o bigint, id bigint").repartition(5)
    order = [F.col("o").asc(), F.col("id").asc()]
    got = group_row_number(df, ["k"], order, out="rn", size="n", partitions=13)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("rn", F.row_number().over(w).cast("bigint")).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    assert sorted(got.select("id", "rn", "n").collect()) == sorted(want.select("id", "rn", "n").collect())


def test_nearest_of_many_centres(spark):
    from courierlake.functions.geo import haversine_m
    from courierlake.operators import drivers

    rnd = random.Random(4)
    centres = [(i, f"a{i}", 5 + rnd.random(), rnd.random()) for i in range(3000)]
    centres.append((9999, "tie", *centres[7][2:]))
    spots = [(i, (5 + rnd.random(), rnd.random())) for i in range(20)] + [(99, centres[7][2:])]
    table = spark.createDataFrame(centres, "geo_area_id int, neighborhood_canonical string, center_lat double, center_lon double")
    places = spark.createDataFrame(spots, "id int, pos struct<lat:double,lon:double>")
    got = {r["id"]: r["neighborhood_canonical"] for r in drivers.with_nearest_area(places, drivers.area_centres(table)).collect()}
    far = places.crossJoin(table).select("id", "neighborhood_canonical", haversine_m(F.col("pos.lat"), F.col("pos.lon"), F.col("center_lat"), F.col("center_lon")).alias("d"), "geo_area_id")
    want = {}
    for r in sorted(far.collect(), key=lambda r: (r["d"], r["geo_area_id"])):
        want.setdefault(r["id"], r["neighborhood_canonical"])
    assert got == want and got[99] == "a7"


def test_zone_clustering_assigns_every_driver_hour_once(spark, data_dir):
    from courierlake.operators import drivers

    pings = Staged(spark, f"{data_dir}/sf0.01").pings
    supply, centres = drivers.cluster_zones(pings, k=6)
    hours = drivers.last_position_per_hour(pings)
    assert supply.agg(F.sum("active_drivers")).first()[0] == hours.count()
    assert supply.select("hour_ts", "zone_id").distinct().count() == supply.count()
    box = hours.agg(F.min("pos.lat"), F.max("pos.lat"), F.min("pos.lon"), F.max("pos.lon")).first()
    for r in centres.collect():
        assert box[0] <= r["zone_center_lat"] <= box[1] and box[2] <= r["zone_center_lon"] <= box[3]
    assert centres.count() <= 6
