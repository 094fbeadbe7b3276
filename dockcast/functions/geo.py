"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast import settings


def great_circle_metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Spherical law of cosines on a 6,371 km sphere, truncated to whole metres.

    The cosine is clamped to [-1, 1]; rounding can push it just above 1 for
    identical points, which would otherwise give NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cosine = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lng1) - F.radians(lng2))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))
    return F.floor(F.lit(settings.EARTH_RADIUS_M) * F.acos(clamped)).cast("bigint")


def district_from_name(name: Column) -> Column:
    """The first two characters of a station name as a number ('0213-...' gives 2), else null."""
    prefix = F.substring(name, 1, 2)
    return F.when(prefix.rlike(r"^[0-9]{2}$"), prefix.cast("int"))
