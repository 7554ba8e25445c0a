"""Weather aggregates across cities: by region, by country and overall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, try_divide, when

from weatherstream.analytics.city_match import (
    CITY_DETAIL_COLUMNS,
    SITE_COLUMNS,
    with_nearest_city,
)
from weatherstream.analytics.observations import deduplicate_by_utc_time
from weatherstream.functions.clock import HOUR, hour_start, period_index, period_start
from weatherstream.functions.weather import validated_celsius
from weatherstream.operators.dedupe import keep_last
from weatherstream.operators.two_way_fit import fit_period_levels


def daily_rollup(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up each local day's weather by region, by country and overall, for drill-down."""
    region_keys = ["event_date", "country", "admin_name"]
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("admin_name") == 1, "country")
        .otherwise("region")
    )
    metrics = {
        "city_rows": count("*"),
        "readings": F.sum("readings"),
        "avg_temp": try_divide(F.sum("temp_sum"), F.sum("temp_count")),
        "max_precipitation": F.max("max_precipitation"),
    }
    return (
        _deduplicate_by_matched_city(
            readings, cities, "temperature_2m", "precipitation"
        )
        .withColumn("event_date", col("event_time").cast("date"))
        .groupBy(*region_keys, "city")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature_2m").alias("temp_sum"),
            count("temperature_2m").alias("temp_count"),
            F.max("precipitation").alias("max_precipitation"),
        )
        .groupingSets([region_keys, region_keys[:2], region_keys[:1]], *region_keys)
        .agg(
            level.alias("area_level"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select("event_date", "area_level", "country", "admin_name", *metrics)
    )


def population_weighted(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the population-weighted temperature per country and local hour.

    `people_wet` is the total population of the cities that reported precipitation.
    """
    population = col("population")
    celsius = col("celsius")
    total_weight = F.sum(when(celsius.isNotNull(), population))
    return (
        _deduplicate_by_matched_city(
            readings, cities, validated_celsius().alias("celsius"), "precipitation"
        )
        .filter(population > 0)
        .groupBy(
            "country",
            "city",
            population,
            hour_start(col("event_time")).alias("hour_start"),
        )
        .agg(avg(celsius).alias("celsius"), (F.max("precipitation") > 0).alias("wet"))
        .groupBy("country", "hour_start")
        .agg(
            F.sum(population).alias("people"),
            F.sum(when(col("wet"), population).otherwise(0)).alias("people_wet"),
            try_divide(F.sum(population * celsius), total_weight).alias(
                "weighted_temp"
            ),
        )
    )


def coverage_adjusted_temperature(readings: DataFrame) -> DataFrame:
    """Compute the hourly mean temperature, adjusted for changes in which cities report.

    Fits a two-way fixed-effects model with a constant offset per city and a level per UTC hour.
    """
    hourly_city_means = (
        deduplicate_by_utc_time(readings, validated_celsius().alias("celsius"))
        .dropna(subset="celsius")
        .groupBy(
            col("city").alias("unit"),
            period_index(col("utc_time"), HOUR).alias("period"),
        )
        .agg(avg("celsius").alias("value"))
    )
    return fit_period_levels(hourly_city_means).select(
        period_start(col("period"), HOUR).alias("utc_hour"),
        col("units").alias("city_names"),
        col("mean").alias("raw_temp"),
        col("level").alias("adjusted_temp"),
    )


def _deduplicate_by_matched_city(
    readings: DataFrame, cities: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the last stored reading per matched row of `cities` and local time.

    Cities that share a name are deduplicated separately.
    """
    timestamped = readings.filter(col("event_time").isNotNull())
    matched = with_nearest_city(
        timestamped.select("id", "event_time", *SITE_COLUMNS, *columns), cities, ["id"]
    )
    dedupe_keys = ["city", *CITY_DETAIL_COLUMNS, "event_time"]
    return keep_last(matched.drop("latitude", "longitude"), dedupe_keys, ["id"])
