"""Great-circle distance and a bounding box that prefilters radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: float | Column, lon2: float | Column) -> Column:
    """Distance in km from each row's (lat1, lon1) to a fixed point or to its (lat2, lon2), on a sphere.

    ``2R·asin(sqrt(sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2)))``; the asin argument
    is capped at 1 so rounding cannot push it out of range.
    """
    phi1 = F.radians(lat1)
    lat2, lon2 = (F.lit(float(x)) if isinstance(x, (int, float)) else x for x in (lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def within_box(lat: Column, lon: Column, lat0: float, lon0: float, radius_km: float) -> Column:
    """A cheap prefilter that keeps every point within ``radius_km`` (and some beyond).

    It can be pushed into the Parquet scan. Near a pole, or when the box crosses
    the antimeridian, the longitude test is dropped or wrapped.
    """
    margin = 1.0 + 1e-9
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM) * margin
    lat_ok = (lat >= lat0 - dlat) & (lat <= lat0 + dlat)
    if abs(lat0) + dlat >= 90.0:
        return lat_ok
    ratio = math.sin(radius_km / EARTH_RADIUS_KM) / math.cos(math.radians(lat0))
    if ratio >= 1.0:
        return lat_ok
    dlon = math.degrees(math.asin(ratio)) * margin
    lo, hi = lon0 - dlon, lon0 + dlon
    if lo < -180.0:
        lon_ok = (lon >= lo + 360.0) | (lon <= hi)
    elif hi > 180.0:
        lon_ok = (lon >= lo) | (lon <= hi - 360.0)
    else:
        lon_ok = (lon >= lo) & (lon <= hi)
    return lat_ok & lon_ok


def cube_of(lat: Column, lon: Column, side_km: float) -> Column:
    """The number of the cube of ``side_km`` that holds a point of the globe, from a grid laid through space.

    Unlike cells of latitude and longitude, cubes are alike everywhere: no point is near a pole or a date line.
    """
    phi, lmb = F.radians(lat), F.radians(lon)
    axes = [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]
    places = [F.floor((axis + 1) * F.lit(EARTH_RADIUS_KM / side_km)) for axis in axes]
    return places[0] * (1 << 40) + places[1] * (1 << 20) + places[2]


def cube_width_km(side_km: float) -> float:
    """The greatest distance, along the surface, between two points of the globe in one cube."""
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(3) * side_km / (2 * EARTH_RADIUS_KM)))
