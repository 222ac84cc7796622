"""Positions on the earth: which are usable, and how far apart two are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Radius of the sphere that distances are measured on.
EARTH_KM = 6371.0


def usable_fix(latitude: str | Column, longitude: str | Column) -> Column:
    """True for a position that a unit really reported.

    Units without a fix report 0, 0. Nulls, NaN and degrees out of range aren't positions either.
    """
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    # Spark orders NaN above all numbers, so ``between`` leaves it out.
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)),
                      F.lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula; exactly 0 between equal positions."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
        * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
