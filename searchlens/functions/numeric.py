"""Numeric expressions: null-safe sums, equal-width buckets, great-circle distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.util import col

# Earth radius used for great-circle distances, in miles, and miles -> kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def safe_add(*cols) -> Column:
    """Row-wise sum with NULL taken as 0; all NULL gives 0, never NULL."""
    if not cols:
        raise ValueError("safe_add needs at least one column")
    return reduce(lambda a, b: a + b, [F.coalesce(col(c), F.lit(0)) for c in cols])


def width_bucket(c, low: float, high: float, buckets: int) -> Column:
    """Equal-width bucket: 0 below ``low``, 1..n inside [low, high), n + 1 from ``high`` on."""
    return F.width_bucket(col(c), F.lit(low), F.lit(high), F.lit(buckets))


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres.

    The asin argument is clamped to 1, so rounding just above 1 gives the
    antipodal distance rather than NaN; NULL inputs stay NULL.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    miles = 2 * EARTH_RADIUS_MI * F.asin(clamped)
    return miles * KM_PER_MILE if unit == "km" else miles
