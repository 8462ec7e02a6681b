"""Great-circle distance and bounding boxes for radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km.

    ``a`` is clamped to [0, 1] so rounding noise never produces NaN.
    """
    lat1, lon1, lat2, lon2 = (F.radians(F.col(c) if isinstance(c, str) else c)
                              for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def rounded_km(distance: Column) -> Column:
    """Distance rounded to 2 decimals; radius membership uses this value."""
    return F.bround(distance, 2)


def search_box(lat: Column, radius_km: Column, margin_km: float = 0.005):
    """Half-extents in degrees of the box that holds a search circle.

    Returns ``(dlat_deg, dlon_deg, covers_pole)``.  The margin keeps pairs
    whose unrounded distance lies just past the radius but rounds onto it.
    ``dlon_deg`` is NULL when the circle holds a pole (all longitudes).
    """
    delta = (radius_km + F.lit(margin_km + 1e-6)) / F.lit(EARTH_RADIUS_KM)
    delta = F.least(delta, F.lit(math.pi))
    dlat = F.degrees(delta)
    covers_pole = (lat + dlat >= 90.0) | (lat - dlat <= -90.0)
    ratio = F.sin(delta) / F.cos(F.radians(lat))
    dlon = F.when(~covers_pole & (ratio < 1.0), F.degrees(F.asin(ratio)))
    return dlat, dlon, covers_pole
