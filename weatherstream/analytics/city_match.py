"""Match readings to rows of the cities table.

Readings have a city name but no country, so cities that share a name are disambiguated by
location. Matching runs once per site (a distinct name and coordinate pair), not per reading.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from weatherstream.functions.geo import valid_coordinates
from weatherstream.operators.dedupe import keep_first
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.neighbours import nearest_candidates
from weatherstream.scratch import materialise

SITE_COLUMNS = ("city", "latitude", "longitude")
CITY_DETAIL_COLUMNS = ("country", "admin_name", "population")

# Replaces both coordinates of an invalid position, because null join keys never match.
_SENTINEL_COORDINATE = 999.0


def find_nearest_cities_by_name(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the details of the nearest city with an exact name match for each site in `readings`.

    Rows with invalid coordinates are excluded on both sides. Ties are broken by country.
    """
    sites = materialise(
        readings.filter(valid_coordinates()).select(*SITE_COLUMNS).distinct()
    )
    valid_cities = cities.filter(valid_coordinates("lat", "lng")).select(
        "city", "lat", "lng", *CITY_DETAIL_COLUMNS
    )
    targets = materialise(keep_first(valid_cities, ["city", "lat", "lng"], ["country"]))
    candidates = nearest_candidates(sites, targets, 1, ["city"])
    return materialise(
        keep_first(candidates, SITE_COLUMNS, ["distance", "country"]).select(
            *SITE_COLUMNS, *CITY_DETAIL_COLUMNS
        )
    )


def with_nearest_city(
    readings: DataFrame,
    cities: DataFrame,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add the country, region and population of the nearest same-name city to `readings`."""
    return lookup_join(
        readings,
        find_nearest_cities_by_name(readings, cities),
        SITE_COLUMNS,
        salt_columns,
        how,
    )


def match_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each reading with its city details and a `match_kind` indicating match confidence.

    - `only`: exactly one city has the name.
    - `nearest`: several cities share the name, and the closest was selected.
    - `ambiguous`: several cities share the name, and no distance can be computed.
    - `unknown`: no city has the name.
    """
    coordinates = [
        when(valid_coordinates(), col(name)).otherwise(_SENTINEL_COORDINATE).alias(name)
        for name in ("latitude", "longitude")
    ]
    keyed_readings = readings.select("id", "city", *coordinates)
    matches = materialise(
        _match_sites(
            materialise(keyed_readings.select(*SITE_COLUMNS).distinct()), cities
        )
    )
    match_kind = coalesce("match_kind", lit("unknown")).alias("match_kind")
    return lookup_join(keyed_readings, matches, SITE_COLUMNS, ["id"], "left").select(
        "id", "city", match_kind, *CITY_DETAIL_COLUMNS
    )


def _match_sites(sites: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the `match_kind` and city details for sites whose name appears in `cities`."""
    is_unique_name = col("is_only")
    name_lookup = materialise(
        cities.groupBy("city").agg(
            (count("*") == 1).alias("is_only"),
            F.min(struct(*CITY_DETAIL_COLUMNS)).alias("first"),
        )
    )
    nearest = find_nearest_cities_by_name(sites, cities).select(
        *SITE_COLUMNS, struct(*CITY_DETAIL_COLUMNS).alias("nearest")
    )
    match_kind = (
        when(is_unique_name, "only")
        .when(col("nearest").isNull(), "ambiguous")
        .otherwise("nearest")
    )
    return (
        lookup_join(sites, name_lookup, ["city"], SITE_COLUMNS)
        .join(nearest, list(SITE_COLUMNS), "left")
        .withColumn(
            "chosen", when(is_unique_name, col("first")).otherwise(col("nearest"))
        )
        .select(*SITE_COLUMNS, match_kind.alias("match_kind"), "chosen.*")
    )
