"""Geospatial expressions on a spherical Earth. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

import itertools

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

EARTH_RADIUS_KM = 6371.0


def position() -> Column:
    """Return a struct of ``latitude`` and ``longitude``, or null if either is missing or out of range."""
    is_valid = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return when(is_valid, struct("latitude", "longitude"))


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(destination[axis] - origin[axis]) / 2)
        for axis in ("latitude", "longitude")
    )
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_cell(point: Column, size_km: float) -> Column:
    """Return the cell containing a position in an Earth-centred 3D Cartesian grid.

    Positions at most ``size_km`` apart fall in the same or adjacent cells, even at the poles and
    across the antimeridian, where a latitude/longitude grid would break.
    """
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return array(
        *(floor(component * (EARTH_RADIUS_KM / size_km)) for component in unit_vector)
    )


def neighbouring_cells(cell: Column) -> Column:
    """Return a grid cell and its 26 neighbours."""
    offsets = array(
        *(lit(list(offset)) for offset in itertools.product((-1, 0, 1), repeat=3))
    )
    return transform(
        offsets,
        lambda offset: zip_with(cell, offset, lambda index, delta: index + delta),
    )
