"""Detect temperature outliers and interpolate missing values from simultaneous nearby readings.

Outlier detection compares readings within overlapping tiles. Interpolation prefilters cities by
grid cell and joins only those with readings in range. Both distribute the searches in dense
regions across all cores to mitigate skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, struct

from weatherstream.analytics.observations import deduplicate_by_site
from weatherstream.functions import geo
from weatherstream.functions.clock import hour_start, utc_time
from weatherstream.functions.weather import validated_celsius
from weatherstream.operators.joins import lookup_join, many_to_many_join
from weatherstream.operators.local_medians import find_local_outliers
from weatherstream.schemas import CITY_KEY
from weatherstream.scratch import materialise

# Standard atmosphere lapse rate: the temperature drop per metre of elevation, in degrees Celsius.
STANDARD_LAPSE_PER_M = 0.0065

# A cell is a cube with side half the search radius, so all its points are in range of each other.
# An area is a cube with side twice the radius, so a search intersects at most eight areas.
_CELLS_PER_RADIUS = 2
_CELLS_PER_AREA = 4


def disagreements(
    readings: DataFrame,
    radius_m: float = 50_000,
    tolerance: int = 8,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return readings whose sea-level temperature is a local outlier.

    An outlier differs from its neighbours' median by more than `tolerance` degrees Celsius.
    Neighbours are the other sites within `radius_m` at the same UTC time.
    """
    sea_level_temp = validated_celsius() + STANDARD_LAPSE_PER_M * col("elevation")
    sites = materialise(
        deduplicate_by_site(readings, sea_level_temp.alias("sea_level_temp")).dropna()
    )
    outliers = materialise(
        find_local_outliers(
            sites, "utc_time", "sea_level_temp", radius_m, tolerance, min_neighbours
        )
    ).drop("latitude", "longitude")
    return lookup_join(
        readings.select("id", "city"), outliers, ["id"], ["id"]
    ).distinct()


def estimate_missing_cities(
    readings: DataFrame, cities: DataFrame, radius_m: float = 50_000
) -> DataFrame:
    """Estimate missing city temperatures at each full UTC hour by inverse distance weighting."""
    is_on_the_hour = utc_time() == hour_start(utc_time())
    valid_readings = readings.filter(
        is_on_the_hour & geo.valid_coordinates() & validated_celsius().isNotNull()
    )
    site_readings = _get_latest_site_readings(valid_readings, col("temperature_2m"))

    covered_areas = materialise(
        site_readings.select("utc_time", *_get_grid_cell(col("at"), radius_m))
        .distinct()
        .select("utc_time", _explode_nearby_areas())
        .distinct()
    )
    city_position = geo.position("lat", "lng")
    city_areas = (
        cities.filter(geo.valid_coordinates("lat", "lng"))
        .select(*CITY_KEY, "lat", "lng", *_get_grid_cell(city_position, radius_m))
        .select(*CITY_KEY, "lat", "lng", _get_area_key())
        # Each city fans out to one row per hour, so even a single-split input needs all cores.
        .repartition(cities.sparkSession.sparkContext.defaultParallelism, *CITY_KEY)
    )
    observed_city_hours = valid_readings.select(
        "city", utc_time().alias("utc_time")
    ).distinct()
    missing_city_hours = materialise(
        lookup_join(city_areas, covered_areas, ["area"], CITY_KEY).join(
            observed_city_hours, ["city", "utc_time"], "left_anti"
        )
    )

    # Cities with identical coordinates share one search.
    query_keys = ["lat", "lng", "utc_time"]
    axes = [city_position[axis].alias(axis) for axis in geo.AXES]
    query_points = materialise(
        missing_city_hours.select(*query_keys).distinct().select("*", *axes)
    )
    distance_km = greatest(geo.chord_to_arc(col("chord_m")) / 1000, lit(1.0))
    weight = col("weight")
    estimates = materialise(
        _join_within_radius(query_points, site_readings, radius_m)
        .withColumn("weight", 1 / F.pow(distance_km, 2))
        .groupBy(*query_keys)
        .agg(
            count("*").alias("sources"),
            (F.sum(weight * col("celsius")) / F.sum(weight)).alias("estimated_temp"),
        )
    )
    return lookup_join(missing_city_hours, estimates, query_keys, CITY_KEY).select(
        *CITY_KEY, col("utc_time").alias("utc_hour"), "sources", "estimated_temp"
    )


def _get_latest_site_readings(readings: DataFrame, celsius: Column) -> DataFrame:
    """Return the latest reading per location and UTC time, dropping it if `celsius` is null."""
    latest_readings = deduplicate_by_site(readings, celsius.alias("celsius")).dropna(
        subset="celsius"
    )
    position = geo.position("latitude", "longitude").alias("at")
    return materialise(latest_readings.select("id", "utc_time", "celsius", position))


def _join_within_radius(
    query_points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each (x, y, z) query point to the `sites` within `radius_m` at the same UTC time."""
    centre = struct(*geo.AXES)
    site_position = col("at")
    cube_side_m = 2 * radius_m
    query_points = query_points.withColumn(
        "area", explode(geo.nearby_cube_keys(centre, radius_m, cube_side_m))
    )
    sites = sites.withColumn("area", geo.cube_key(site_position, cube_side_m))
    return (
        many_to_many_join(query_points, sites, ["utc_time", "area"])
        .withColumn("chord_m", geo.chord_m(centre, site_position))
        .filter(col("chord_m") <= geo.arc_to_chord(radius_m))
    )


def _get_grid_cell(point: Column, radius_m: float) -> Sequence[Column]:
    index = geo.grid_index(point, radius_m / _CELLS_PER_RADIUS)
    return [index[axis].alias(axis) for axis in geo.AXES]


def _get_area_key() -> Column:
    return geo.cube_key(struct(*geo.AXES), _CELLS_PER_AREA).alias("area")


def _explode_nearby_areas() -> Column:
    areas = geo.nearby_cube_keys(struct(*geo.AXES), _CELLS_PER_RADIUS, _CELLS_PER_AREA)
    return explode(areas).alias("area")
