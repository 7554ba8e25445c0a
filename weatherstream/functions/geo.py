"""Positions and distances on a spherical earth.

Proximity searches use a cubic grid over earth-centred Cartesian coordinates in metres. Unlike a
latitude/longitude grid, it has no discontinuity at the antimeridian or singularity at the poles.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# The weather maps use a quarter-degree grid.
MAP_CELLS_PER_DEGREE = 4
MAP_WIDTH = 360 * MAP_CELLS_PER_DEGREE
MAP_TOP_ROW = 90 * MAP_CELLS_PER_DEGREE


def valid_coordinates(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Check that latitude and longitude are non-null and in range. Never returns null."""
    in_range = col(lat).between(-90, 90) & col(lng).between(-180, 180)
    return col(lat).isNotNull() & col(lng).isNotNull() & in_range


def great_circle_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance in metres between two points (haversine formula)."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def position(lat: str, lng: str) -> Column:
    """Convert coordinates in degrees to a struct of earth-centred x, y and z."""
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_M
    return struct(
        (xy_radius * cos(radians(lng))).alias("x"),
        (xy_radius * sin(radians(lng))).alias("y"),
        (sin(radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def chord_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions, monotonic in great-circle distance."""
    deltas = [a[axis] - b[axis] for axis in AXES]
    return sqrt(sum(delta * delta for delta in deltas))


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance. Inverse of `arc_to_chord`."""
    return 2 * EARTH_RADIUS_M * asin(chord / (2 * EARTH_RADIUS_M))


def grid_index(point: Column, cube_size: float) -> Column:
    """Return the integer x, y and z of the cube containing `point`, itself usable as a point."""
    return struct(*[floor(point[axis] / cube_size).alias(axis) for axis in AXES])


def cube_key(point: Column, cube_size: Column | float) -> Column:
    """Return the hash key of the grid cube containing `point`."""
    return xxhash64(*[floor(point[axis] / cube_size) for axis in AXES])


def nearby_cube_keys(
    point: Column, radius: Column | float, cube_size: Column | float
) -> Column:
    """Return the keys of the cubes (at most eight) within `radius` of `point`.

    `cube_size` must be at least `2 * radius`.
    """
    axis_bounds = [
        (
            floor((point[axis] - radius) / cube_size),
            floor((point[axis] + radius) / cube_size),
        )
        for axis in AXES
    ]
    return array_distinct(
        array(*[xxhash64(*corner) for corner in itertools.product(*axis_bounds)])
    )


def map_row() -> Column:
    """Return a reading's map row, from -360 at the south pole to 360 at the north pole."""
    return floor(col("latitude") * MAP_CELLS_PER_DEGREE).cast("int")


def map_column() -> Column:
    """Return a reading's map column, counted eastward from the antimeridian."""
    return (floor((col("longitude") + 180) * MAP_CELLS_PER_DEGREE) % MAP_WIDTH).cast(
        "int"
    )
