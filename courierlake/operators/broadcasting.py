"""Broadcast hints behind a checked size.

A broadcast hint overrides Spark's own size threshold, so a side that grows
past what executors can hold would still be shipped whole to every task.
Lookup tables (area spellings, the list of sheet syncs) are small by nature,
but nothing stops them from growing; their row count is checked first, with
a bounded count (``limit(n + 1)``) so the check stays cheap whatever the
size. Past the bound the join is left to the planner, which shuffles both
sides (or broadcasts after all when adaptive execution measures a small
side at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast on a hint: at a few narrow columns this is a
# few megabytes per executor.
MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most
    ``max_rows + 1`` of them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows,
    otherwise unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df
