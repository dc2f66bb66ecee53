"""Jobs over the ping log do their costly steps once and move only what they
need. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courierlake.operators import drivers, gps, incremental, ranking, routes
from courierlake.sources import sinks
from courierlake.streaming import pings as stream

START = dt.datetime(2025, 7, 7, 10, 0, 30)


def raw_pings(spark, seconds, driver=1):
    rows = [
        (driver, (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"), f"{5.6 + i / 1000:.3f}", "-0.2", "90", "a.json", i)
        for i, s in enumerate(seconds)
    ]
    columns = "driver_id long, ping_ts string, latitude string, longitude string, battery_level string, source_file string, source_row_number long"
    return spark.createDataFrame(rows, columns).withColumn("ingested_at", F.lit("2025-07-07 12:00:00").cast("timestamp"))


def counted(df, column="driver_id"):
    """``df`` and the number of values of ``column`` that were computed so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(see, df.schema[column].dataType).asNondeterministic()(column)), seen


def test_only_pings_in_company_are_compared(spark):
    edge = 569.6  # 10:09:59.6 and 10:10:00.4 lie in different buckets
    pings = gps.clean_pings(raw_pings(spark, [0, 30, 60, 90, 90.5, 120, edge, edge + 0.8]))
    met = gps.in_company(pings).select("source_row_number").collect()
    assert sorted(r[0] for r in met) == [3, 4, 6, 7]


def test_positions_are_computed_once_for_all_turns_of_k_means(spark):
    pings, seen = counted(gps.clean_pings(raw_pings(spark, range(0, 72_000, 3600))))
    supply, _ = drivers.cluster_zones(pings, k=2)
    assert supply.agg(F.sum("active_drivers")).first()[0] == 20 == seen.value


def test_driven_steps_are_computed_once(spark):
    pings, seen = counted(gps.clean_pings(raw_pings(spark, range(0, 600, 30))))
    orders = spark.createDataFrame([(1, START, START + dt.timedelta(minutes=9, seconds=30))], "driver_id long, picked_up_at timestamp, delivered_at timestamp")
    areas = spark.createDataFrame([(1, "Osu", 5.6, -0.2)], "geo_area_id long, neighborhood_canonical string, center_lat double, center_lon double")
    row = routes.traffic_speed_hourly(orders, pings, areas).collect()
    assert [(r.steps, r.drivers) for r in row] == [(19, 1)] and seen.value == 20


def test_copies_are_ranked_without_columns_that_the_audit_lacks(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(ranking, "written", lambda df, what: moved.extend(df.columns) or sinks.written(df, what))
    audit = gps.duplicate_audit(gps.clean_pings(raw_pings(spark, [0, 30]).union(raw_pings(spark, [0]))))
    assert sorted((r.copy_rank, r.copies) for r in audit.collect()) == [(1, 1), (1, 2), (2, 2)]
    own = {*gps.FINGERPRINT, *gps.LINEAGE, "event_date"}
    assert own < set(moved) and len(moved) == len(own) + 2  # and the place of the row


def test_ping_ids_are_made_after_the_last_shuffle(spark, scratch_dir):
    pings = gps.dedup_pings(gps.clean_pings(raw_pings(spark, [0, 30, 60])))
    plan = sinks._rebalanced(pings, ["event_date"], gps.written_ping_id())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1 and plan.index("md5(") < plan.index("RebalancePartitions")
    sinks.write_partitions(pings, f"{scratch_dir}/fact", ["event_date"], gps.written_ping_id())
    fact = spark.read.schema(gps.PING_FACT).parquet(f"{scratch_dir}/fact")
    assert sorted(fact.select(pings.columns).collect()) == sorted(pings.collect())


def test_a_refresh_reads_its_loads_twice(spark, scratch_dir):
    raw, seen = counted(raw_pings(spark, range(0, 300, 30)), "ping_ts")
    store = incremental.PingPartitionStore(spark, scratch_dir)
    assert store.apply(raw, "1") == [START.date()] and seen.value == 20
    assert [tuple(r)[1:] for r in store.summary().collect()] == [(10, 0, 1)]


def test_the_dedup_stream_counts_copies_without_a_join(spark, scratch_dir):
    for batch, seconds in enumerate(([0, 30], [30, 60], [30])):
        stream.dedup_batch(spark, raw_pings(spark, seconds).withColumn("latitude", F.lit("5.6")), batch, scratch_dir)
    table = stream.dedup_table(spark, scratch_dir)
    assert sorted((r.ping_ts.second, r.copies) for r in table.collect()) == [(0, 3), (30, 1), (30, 1)]
    assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_a_load_sorts_few_files_in_a_task(spark, scratch_dir):
    raw_pings(spark, range(0, 1200, 30)).repartition(40, "source_row_number").write.option("maxRecordsPerFile", 1).parquet(f"{scratch_dir}/raw")
    raw = spark.read.parquet(f"{scratch_dir}/raw").withColumn("source_row_number", F.spark_partition_id().cast("long"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    incremental.merge_pings(spark, gps.clean_pings(raw), f"{scratch_dir}/fact", f"{scratch_dir}/staged")
    fact = spark.read.schema(gps.PING_FACT).parquet(f"{scratch_dir}/fact")
    assert fact.count() == 40 and fact.groupBy("source_row_number").count().agg(F.max("count")).first()[0] <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
