"""Cluster cities into weather types with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from weatherstream.analytics.observations import deduplicate_by_local_time
from weatherstream.functions.weather import validated_celsius
from weatherstream.models.training import feature_vector
from weatherstream.scratch import materialise
from weatherstream.sources.tables import TableSpec, Table

FEATURES = ("avg_temp", "temp_spread", "avg_humidity", "wet_share")
CENTRES = TableSpec(
    "weather_type_centres",
    {"cluster_no": "int", "cities": "bigint", **dict.fromkeys(FEATURES, "double")},
)

# Below this standard deviation, a feature differs between cities only by rounding error.
_MIN_SPREAD = 1e-9


def city_climates(readings: DataFrame, min_readings: int = 96) -> DataFrame:
    """Aggregate the climate features of each city with at least `min_readings` complete rows."""
    required_cols = [
        validated_celsius().alias("celsius"),
        "relative_humidity_2m",
        "precipitation",
    ]
    return (
        deduplicate_by_local_time(readings, *required_cols)
        .dropna()
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            avg("celsius").alias("avg_temp"),
            stddev_pop("celsius").alias("temp_spread"),
            avg("relative_humidity_2m").alias("avg_humidity"),
            avg((col("precipitation") > 0).cast("double")).alias("wet_share"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def assign_types(
    climates: DataFrame, centres_table: Table, max_clusters: int = 4
) -> DataFrame:
    """Assign each city a `cluster_no` and write the cluster centres in their original units.

    Features are first standardised to zero mean and unit variance so they carry equal weight.
    """
    climates = materialise(climates)
    moments = [struct(avg(name), stddev_pop(name)) for name in FEATURES]
    scaled = {
        name: (
            (col(name) - mean) / stddev if stddev and stddev > _MIN_SPREAD else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, climates.agg(*moments).first())
    }
    # MLlib fails when k exceeds the number of distinct points.
    num_clusters = (
        climates.select(array(*scaled.values())).distinct().limit(max_clusters).count()
    )
    clustered_df = climates.withColumn("cluster_no", lit(0))
    if num_clusters > 1:
        features_df = climates.select("*", feature_vector(scaled))
        k_means = KMeans(k=num_clusters, initSteps=4, maxIter=50, tol=0.01, seed=0)
        model = k_means.setPredictionCol("cluster_no").fit(features_df)
        clustered_df = model.transform(features_df).drop("features")
    means = [avg(name).alias(name) for name in FEATURES]
    centres_table.replace(
        clustered_df.groupBy("cluster_no").agg(count("*").alias("cities"), *means)
    )
    return clustered_df
