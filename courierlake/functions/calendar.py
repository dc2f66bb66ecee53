"""Calendar keys and durations. All of them assume the session time zone is
UTC (see :func:`courierlake.session.pin_utc`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_text(c) -> Column:
    """Fixed-width UTC rendering used inside hashes."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (BIGINT), NULL if either is NULL."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def minutes_between(start, end) -> Column:
    """``end - start`` in fractional minutes; negatives kept."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def week_start(c) -> Column:
    """Monday (UTC) of the week holding the instant or date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def month_start(c) -> Column:
    """First day of the UTC month."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_id(c) -> Column:
    """yyyymmdd integer key of the UTC date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def time_id(c) -> Column:
    """hhmmss integer key of the UTC time, fractions dropped."""
    return F.date_format(_col(c), "HHmmss").cast("int")
