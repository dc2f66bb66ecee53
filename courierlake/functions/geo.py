"""Great-circle distance as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _rad(c) -> Column:
    return F.radians((F.col(c) if isinstance(c, str) else c).cast("double"))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    The asin argument is clamped to 1 only after the NULL test, because
    ``least(NULL, 1)`` is 1 and would turn a missing point into half the
    globe.
    """
    p1, p2 = _rad(lat1), _rad(lat2)
    dphi = p2 - p1
    dlam = _rad(lon2) - _rad(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.when(a.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0)))))
