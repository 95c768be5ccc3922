"""Planar distances and nearest-centre choice as column expressions.

Distances are Euclidean in degrees of latitude and longitude, not great-circle distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RADIUS = 1.0


def usable(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not NaN."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def on_map(lat: Column, lon: Column) -> Column:
    """Both coordinates finite and not the (0, 0) that stands for an unknown place; never null."""
    finite = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    return F.coalesce(finite & ((lat != 0) | (lon != 0)), F.lit(False))


def planar_distance(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """sqrt(dlat^2 + dlon^2), in degrees."""
    dlat = lat - lat2
    dlon = lon - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def centres_in_range(lat: Column, lon: Column, centres: Column, radius: float) -> Column:
    """Array of struct(distance, metro_ord, metro) for centres strictly within ``radius``.

    ``centres`` is an array of struct(metro_ord, metro, metro_lat, metro_lon). The struct's field
    order makes array ordering go by distance, then metro_ord.
    """
    scored = F.transform(
        centres,
        lambda m: F.struct(
            planar_distance(lat, lon, m["metro_lat"], m["metro_lon"]).alias("distance"),
            m["metro_ord"].alias("metro_ord"),
            m["metro"].alias("metro"),
        ),
    )
    return F.when(usable(lat, lon), F.filter(scored, lambda s: s["distance"] < F.lit(radius)))


def nearest_centre(lat: Column, lon: Column, centres: Column, radius: float) -> Column:
    """Struct(distance, metro_ord, metro) of the closest centre in range, or null.

    Equal distances go to the smaller metro_ord; a distance of 0 is a match like any other.
    """
    return F.array_min(centres_in_range(lat, lon, centres, radius))
