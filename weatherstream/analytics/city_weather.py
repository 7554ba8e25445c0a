"""Per-city weather statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    mode,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from weatherstream.analytics.observations import deduplicate_by_local_time
from weatherstream.functions.weather import (
    KMH,
    compass_point,
    condition_label,
    validated_celsius,
)
from weatherstream.operators.joins import lookup_join
from weatherstream.scratch import materialise

CALM_THRESHOLD_KMH = 1


def daily_summary(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation, peak gust and most common condition by city and day."""
    temperature = col("temperature_2m")
    max_temp_sort_key = when(
        temperature.isNotNull(), struct(-temperature, "event_time")
    )
    return (
        deduplicate_by_local_time(
            readings, "temperature_2m", "precipitation", "wind_gusts_10m", "weathercode"
        )
        .groupBy("city", col("event_time").cast("date").alias("event_date"))
        .agg(
            count("*").alias("readings"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            avg(temperature).alias("avg_temp"),
            F.min(max_temp_sort_key)["event_time"].alias("max_temp_time"),
            F.sum("precipitation").alias("precipitation_sum"),
            F.max("wind_gusts_10m").alias("max_gust"),
            mode(condition_label(), deterministic=True).alias("main_condition"),
        )
    )


def daily_extremes(readings: DataFrame, places: int = 10) -> DataFrame:
    """Rank the hottest, coldest, wettest and windiest cities for each local day.

    Returns the top `places` cities per category, with ties broken by name.
    """
    rain = when(col("precipitation") > 0, col("precipitation"))
    gust = when(col("wind_speed_unit") == KMH, col("wind_gusts_10m"))
    scores = (
        deduplicate_by_local_time(
            readings,
            validated_celsius().alias("celsius"),
            rain.alias("rain"),
            gust.alias("gust"),
        )
        .groupBy("city", col("event_time").cast("date").alias("event_date"))
        .agg(
            F.max("celsius").alias("hottest"),
            F.min("celsius").alias("coldest"),
            F.round(F.sum("rain"), 3).alias("wettest"),
            F.max("gust").alias("windiest"),
        )
        .unpivot(["city", "event_date"], None, "category", "score")
        .filter(col("score").isNotNull())
    )
    sort_key = when(col("category") == "coldest", col("score")).otherwise(-col("score"))
    rank_window = Window.partitionBy("event_date", "category").orderBy(sort_key, "city")
    # Spark applies the limit in each task before the shuffle, so no task gets a full day's rows.
    return scores.select(
        "event_date",
        "category",
        row_number().over(rank_window).alias("place"),
        "city",
        "score",
    ).filter(col("place") <= places)


def temperature_anomalies(
    readings: DataFrame, z_limit: float = 3.0, min_readings: int = 12
) -> DataFrame:
    """Return temperatures whose absolute z-score for their city and hour of day exceeds `z_limit`.

    The first pass computes baselines and keeps the (city, hour) groups whose minimum or maximum
    is anomalous. The second pass scores only the readings in those groups.
    """
    group_keys = ["city", "hour_of_day"]
    hour_of_day = hour("event_time").alias("hour_of_day")
    celsius = validated_celsius().alias("celsius")

    def z_score(column: str) -> Column:
        return try_divide(col(column) - col("normal_temp"), col("spread"))

    baselines = materialise(
        deduplicate_by_local_time(readings, celsius)
        .groupBy("city", hour_of_day)
        .agg(
            count("celsius").alias("values"),
            F.min("celsius").alias("low"),
            F.max("celsius").alias("high"),
            avg("celsius").alias("normal_temp"),
            stddev_samp("celsius").alias("spread"),
        )
        .filter((col("values") >= min_readings) & (col("low") < col("high")))
        .filter((z_score("high") > z_limit) | (z_score("low") < -z_limit))
        .select(*group_keys, "normal_temp", "spread")
    )
    temperatures = readings.select("id", "city", "event_time", hour_of_day, celsius)
    candidates = lookup_join(temperatures, baselines, group_keys, ["id"])
    return (
        deduplicate_by_local_time(candidates, "celsius", "normal_temp", "spread")
        .withColumn("z_score", z_score("celsius"))
        .filter(F.abs("z_score") > z_limit)
        .withColumnRenamed("celsius", "temperature_2m")
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Aggregate wind frequency, mean speed and peak gust by city and compass sector."""
    speed = when(col("wind_speed_unit") == KMH, col("wind_speed_10m"))
    direction = col("wind_direction_10m")
    sector = when(col("speed") < CALM_THRESHOLD_KMH, "Calm").otherwise(
        compass_point(direction)
    )
    share = col("readings") / F.sum("readings").over(Window.partitionBy("city"))
    return (
        deduplicate_by_local_time(
            readings, speed.alias("speed"), direction, "wind_gusts_10m"
        )
        .filter((col("speed") >= 0) & direction.between(0, 360))
        .groupBy("city", sector.alias("sector"))
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("avg_speed"),
            F.max("wind_gusts_10m").alias("max_gust"),
        )
        .select(
            "city", "sector", "readings", share.alias("share"), "avg_speed", "max_gust"
        )
    )
