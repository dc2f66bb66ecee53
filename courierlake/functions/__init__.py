"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation. None of them is
a Python UDF.
"""

from courierlake.functions.calendar import (
    date_id,
    micros_between,
    minutes_between,
    month_start,
    seconds_between,
    time_id,
    ts_text,
    week_start,
)
from courierlake.functions.geo import EARTH_RADIUS_M, haversine_m
from courierlake.functions.ids import md5_id, surrogate_key
from courierlake.functions.parsing import (
    amount_text,
    commission_rate,
    iso_date,
    iso_instant,
    plain_key,
    slug,
    squash_blanks,
    trim_to_null,
    try_decimal,
)

__all__ = [
    "EARTH_RADIUS_M",
    "amount_text",
    "commission_rate",
    "date_id",
    "haversine_m",
    "iso_date",
    "iso_instant",
    "md5_id",
    "micros_between",
    "minutes_between",
    "month_start",
    "plain_key",
    "seconds_between",
    "slug",
    "squash_blanks",
    "surrogate_key",
    "time_id",
    "trim_to_null",
    "try_decimal",
    "ts_text",
    "week_start",
]
