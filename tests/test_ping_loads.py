"""Ping loads that start from nothing, stop half-way or bring nothing readable,
and hours of the availability stream. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from courierlake.operators import drivers, gps
from courierlake.operators.incremental import PingPartitionStore
from courierlake.plans.gps import load_pings
from courierlake.schemas import GPS_PINGS_RAW
from courierlake.sources.sinks import read_or_empty
from courierlake.streaming import pings


def raw(spark, rows):
    """(driver, time text, hours after 2025-09-01 at which it was loaded)"""
    at = lambda h: dt.datetime(2025, 9, 1, tzinfo=dt.UTC) + dt.timedelta(hours=h)
    return spark.createDataFrame(
        [(d, t, "5.1", "-0.2", "80", f"f{h}", n, at(h)) for n, (d, t, h) in enumerate(rows)], GPS_PINGS_RAW
    )


def test_empty_log(spark, scratch_dir):
    none = raw(spark, [])
    assert load_pings(spark, none, f"{scratch_dir}/fact", f"{scratch_dir}/rejects") == {"rejected_time": 0, "flagged_other": 0, "by_reason": {}}
    assert spark.read.schema(gps.PING_FACT).parquet(f"{scratch_dir}/fact").count() == 0
    store = PingPartitionStore(spark, f"{scratch_dir}/store")
    store.refresh_all(none)
    assert store.summary().count() == 0 and store.hourly().count() == 0
    supply, centres = drivers.cluster_zones(gps.dedup_pings(gps.clean_pings(none)))
    assert supply.count() == 0 and centres.count() == 0


def test_load_after_a_stop_in_the_first_write(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/fact/_temporary/0")
    load = raw(spark, [(1, "2025-09-01T00:00:00Z", 1), (1, "2025-09-01T00:00:00Z", 2)])
    load_pings(spark, load, f"{scratch_dir}/fact", f"{scratch_dir}/rejects")
    assert read_or_empty(spark, f"{scratch_dir}/fact", gps.PING_FACT).count() == 1
    assert os.listdir(f"{scratch_dir}/fact_staging") == []


def test_unreadable_first_batch_of_the_dedup_stream(spark, scratch_dir):
    where = [f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint")]
    for rows in ([(1, "junk", 1)], [(1, "2025-09-01T00:00:00Z", 2)], [(1, "2025-09-01T00:00:00Z", 3)]):
        raw(spark, rows).write.mode("append").parquet(where[0])
        pings.run_dedup(spark, *where)
    assert [r.copies for r in pings.dedup_table(spark, where[1]).collect()] == [2]


def test_hours_are_published_once_after_the_delay(spark, scratch_dir):
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    seen = []
    loads = [
        [(1, "2025-09-01T00:10:00Z", 1), (1, "2025-09-01T00:10:00Z", 1), (1, "2025-09-01T05:00:00Z", 5)],
        [(1, "2025-09-01T00:20:00Z", 6), (1, "2025-09-03T00:30:00Z", 49)],  # late, but within 48 hours
        [(1, "2025-09-03T02:00:00Z", 50)],
        [(1, "2025-09-01T00:30:00Z", 51), (1, "2025-09-03T02:30:00Z", 51)],  # too late
    ]
    for load in loads:
        raw(spark, load).write.mode("append").parquet(landing)
        pings.run_availability(spark, landing, out, checkpoint)
        seen.append({(r.hour_ts.day, r.hour_ts.hour): r.ping_count for r in pings.final_hours(spark, out).collect()})
    assert seen == [{}, {}, {(1, 0): 2}, {(1, 0): 2}]
    whole = pings.availability_table(spark, out, checkpoint).collect()
    assert {(r.hour_ts.day, r.hour_ts.hour): r.ping_count for r in whole} == {(1, 0): 2, (1, 5): 1, (3, 0): 1, (3, 2): 2}
    assert len(whole) == 4
