"""Nearest-neighbour search and spatial clustering of cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from weatherstream.functions import geo
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.linkage import with_clusters
from weatherstream.operators.neighbours import nearest_candidates
from weatherstream.schemas import CITY_KEY
from weatherstream.scratch import materialise


def nearest_cities(cities: DataFrame, count: int = 5) -> DataFrame:
    """Return each city's `count` nearest neighbours, with distances rounded to whole metres.

    Ties are broken by name and country. The search fetches `count + 1` cities once per distinct
    point, then excludes each city from its own results. Among cities with identical coordinates,
    only the first `count + 1` by name can be selected.
    """
    is_pole = F.abs("lat") == 90
    valid_cities = cities.filter(geo.valid_coordinates("lat", "lng")).select(
        *CITY_KEY, "lat", when(is_pole, 0).otherwise(col("lng")).alias("lng")
    )
    name_window = Window.partitionBy("lat", "lng").orderBy(*CITY_KEY)
    targets = materialise(
        valid_cities.withColumn("place", row_number().over(name_window)).filter(
            col("place") <= count + 1
        )
    )
    point_columns = ["latitude", "longitude"]
    query_points = (
        targets.filter(col("place") == 1).select("lat", "lng").toDF(*point_columns)
    )

    distance_window = Window.partitionBy(*point_columns).orderBy(
        "distance_m", *CITY_KEY
    )
    neighbour_lists = materialise(
        nearest_candidates(query_points, targets, count + 1)
        .withColumn("distance_m", floor(col("distance") + 0.5))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= count + 1)
        .groupBy(*point_columns)
        .agg(sort_array(collect_list(struct("distance_m", *CITY_KEY))))
        .toDF("lat", "lng", "shortlist")
    )
    other_cities = F.filter(
        "shortlist",
        lambda row: (row.city != col("city")) | (row.country != col("country")),
    )
    return (
        lookup_join(valid_cities, neighbour_lists, ["lat", "lng"], CITY_KEY)
        .select(
            *CITY_KEY,
            posexplode(F.slice(other_cities, 1, count)).alias("index", "neighbour"),
        )
        .select(
            *CITY_KEY,
            (col("index") + 1).alias("place"),
            col("neighbour.city").alias("neighbour_city"),
            col("neighbour.country").alias("neighbour_country"),
            "neighbour.distance_m",
        )
    )


def agglomerations(cities: DataFrame, link_metres: float = 10_000) -> DataFrame:
    """Return each city with the size, population and largest city of its single-linkage cluster."""
    has_valid_coordinates = geo.valid_coordinates("lat", "lng")
    members = cities.filter(has_valid_coordinates).select(
        *CITY_KEY, "population", "lat", "lng"
    )
    members = with_clusters(members, "lat", "lng", link_metres)
    population = col("population")
    population_desc_key = struct(
        population.isNull(), bitwise_not(population), *CITY_KEY
    )
    cluster_stats = materialise(
        members.groupBy("cluster").agg(
            F.min(population_desc_key)["city"].alias("lead_city"),
            F.min(population_desc_key)["country"].alias("lead_country"),
            F.count("*").alias("members"),
            F.sum(population).alias("total_population"),
        )
    )
    clustered = lookup_join(members, cluster_stats, ["cluster"], CITY_KEY)
    unclustered = cities.filter(~has_valid_coordinates).select(
        *CITY_KEY, *CITY_KEY, lit(1), population
    )
    return clustered.select(*CITY_KEY, *cluster_stats.drop("cluster").columns).union(
        unclustered
    )
