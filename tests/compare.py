"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of the folder as a view, UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df) -> tuple[list, list]:
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def rows_of_duckdb(con, sql: str) -> tuple[list, list]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(spark_df, con, sql: str) -> None:
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    diff = [(a, b) for a, b in zip(s_rows, d_rows) if not _same(a, b)]
    assert not diff, f"{len(diff)} rows differ, first: spark={diff[0][0]} duckdb={diff[0][1]}"
