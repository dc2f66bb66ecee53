"""Stopping and resuming: streams restarted from their checkpoint after more
files land, and the daily refresh resumed after only its first steps ran,
end with the same tables as one uninterrupted run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.plans import warehouse
from courierlake.plans.oracles import expand
from courierlake.sources import Tables
from courierlake.streaming import pings, settlements, status_events
from tests.compare import assert_same, duckdb_over


def land(df: DataFrame, landing: str, group_col: str, part: str) -> None:
    """Write one batch of files into the landing folder: one Parquet file per
    value of ``group_col``, under a sub-folder per landing round."""
    df.repartition(group_col).write.mode("overwrite").parquet(f"{landing}/{part}")


def halves(df: DataFrame, col: str):
    cut = df.agg(F.percentile_approx(col, 0.5)).first()[0]
    return df.filter(F.col(col) <= F.lit(cut)), df.filter(F.col(col) > F.lit(cut))


def test_status_stream_resumes_without_duplicates(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    audit = Tables(spark, tables).status_audit
    first, rest = halves(audit, "ingested_at")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(first, landing, "ingested_at", "round=1")
    status_events.run(spark, landing, out, ckpt)
    land(rest, landing, "ingested_at", "round=2")
    status_events.run(spark, landing, out, ckpt)
    status_events.run(spark, landing, out, ckpt)
    sql = """
        SELECT md5(concat_ws('|', order_id, status, strftime(status_ts, '%Y-%m-%d %H:%M:%S.%f'), 'audit_log')) AS event_id,
            order_id, status, status_ts, 'audit_log' AS event_source, min(ingested_at) AS first_ingested_at, count(*) AS copies
        FROM status_audit GROUP BY order_id, status, status_ts"""
    assert_same(status_events.event_table(spark, out), duckdb_over(tables), sql)


def test_ping_dedup_stream_resumes_without_duplicates(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    raw = Tables(spark, tables).gps_pings_raw
    first, rest = halves(raw, "ingested_at")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(first, landing, "ingested_at", "round=1")
    pings.run_dedup(spark, landing, out, ckpt)
    land(rest, landing, "ingested_at", "round=2")
    pings.run_dedup(spark, landing, out, ckpt)
    sql = expand(
        "WITH {{typed_pings}} SELECT driver_id, ping_ts, latitude_5, longitude_5, event_date, count(*) AS copies "
        "FROM clean_pings GROUP BY ALL"
    )
    assert_same(pings.dedup_table(spark, out), duckdb_over(tables), sql)


def test_settlement_stream_takes_each_file_once(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    t = Tables(spark, tables)
    lines = t.settlement_lines_raw
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    early = lines.filter(F.col("source_file").isin(files[: len(files) // 2]))
    late = lines.filter(~F.col("source_file").isin(files[: len(files) // 2]))
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/fact", f"{scratch_dir}/ckpt"
    land(early, landing, "source_file", "round=1")
    settlements.run(spark, landing, t.order_snapshot, sink, ckpt)
    land(late, landing, "source_file", "round=2")
    settlements.run(spark, landing, t.order_snapshot, sink, ckpt)
    settlements.run(spark, landing, t.order_snapshot, sink, ckpt)
    got = spark.read.parquet(sink).select("settlement_line_id", "source_file", "source_row_number", "order_id", "match_status")
    sql = expand(
        "WITH {{settlement_fact}} SELECT settlement_line_id, source_file, source_row_number, order_id, match_status FROM settle_fact"
    )
    assert_same(got, duckdb_over(tables), sql)


def files_under(folder: str) -> list[str]:
    """All files, those inside partitions too; a rewritten one has a new name."""
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_daily_refresh_resumes_after_a_stop(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    stopped = warehouse.DailyRun(spark, tables, f"{scratch_dir}/stopped")
    for name in warehouse.STEPS[:4]:
        stopped.build(name)
    written_before = {n: files_under(stopped.path(n)) for n in warehouse.STEPS[:4]}
    resumed = {r["table_name"]: r["row_count"] for r in stopped.run().collect()}
    for n, files in written_before.items():
        assert files_under(stopped.path(n)) == files
    fresh = {r["table_name"]: r["row_count"] for r in warehouse.DailyRun(spark, tables, f"{scratch_dir}/fresh").run().collect()}
    assert resumed == fresh and set(fresh) == set(warehouse.STEPS)
