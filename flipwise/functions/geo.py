"""Great-circle distance and grid cells as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def cell_size_deg(radius_m: float) -> float:
    """Grid cell edge in degrees: the latitude span of ``radius_m``."""
    return math.degrees(radius_m / EARTH_RADIUS_M)


def cell_of(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def lon_half_width_deg(lat: Column, radius_m: float) -> Column:
    """Longitude half-width of the ``radius_m`` disc around a point at ``lat``.

    From hav(d/R) >= cos(lat1) cos(lat2) hav(dlon) with lat2 up to one cell
    further from the equator; capped at 180 degrees near the poles.
    """
    size = cell_size_deg(radius_m)
    hav_r = math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2
    c1 = F.cos(F.radians(F.abs(lat)))
    c2 = F.cos(F.radians(F.least(F.abs(lat) + F.lit(size), F.lit(90.0))))
    ratio = F.lit(hav_r) / F.greatest(c1 * c2, F.lit(1e-12))
    half = F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(ratio, F.lit(1.0)))))
    return F.least(half * F.lit(1.000001) + F.lit(1e-9), F.lit(180.0))
