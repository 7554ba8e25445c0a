"""Queries for the dashboard panels.

The first four charts use the raw readings table: local wall-clock times, with no unit conversion
or deduplication.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    sequence,
)

from weatherstream.analytics.observations import deduplicate_by_utc_time
from weatherstream.functions import clock
from weatherstream.functions.clock import (
    HOUR,
    day_start,
    hour_start,
    utc_now,
    timestamp_ntz_literal,
)
from weatherstream.functions.weather import condition_label, temperature_band
from weatherstream.operators.dedupe import keep_last

GAUGE_SPAN = timedelta(hours=1)
PIE_HOURS = 24
PIE_SPAN = timedelta(hours=PIE_HOURS)


def in_last_hour(as_of: datetime) -> Column:
    """Return a predicate for readings after `as_of` minus one hour, with no upper bound."""
    return col("event_time") > timestamp_ntz_literal(as_of - GAUGE_SPAN)


def in_last_day(as_of: datetime) -> Column:
    """Return a predicate for readings at or after `as_of` minus 24 hours, with no upper bound."""
    return col("event_time") >= timestamp_ntz_literal(as_of - PIE_SPAN)


def records_per_day(readings: DataFrame) -> DataFrame:
    """Count stored rows per local day for the area chart, newest first."""
    return (
        readings.groupBy(day_start(col("event_time")).alias("date"))
        .agg(count("*").alias("total_records"))
        .orderBy(desc_nulls_first("date"))
    )


def temp_rain_per_hour(readings: DataFrame) -> DataFrame:
    """Return mean temperature and total precipitation per local hour, newest first.

    Used by the combined chart.
    """
    return (
        readings.groupBy(hour_start(col("event_time")).alias("time"))
        .agg(
            avg("temperature_2m").alias("temp"),
            F.sum("precipitation").alias("rain_intensity"),
        )
        .orderBy(desc_nulls_first("time"))
    )


def avg_temp_last_hour(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row for the gauge: the last hour's mean temperature, null if there is no data."""
    as_of = as_of or utc_now()
    recent = _prune_partitions_before(readings, as_of - GAUGE_SPAN).filter(
        in_last_hour(as_of)
    )
    return recent.agg(avg("temperature_2m").alias("avg_temp"))


def conditions_last_day(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count rows per condition over the last 24 hours for the pie chart, largest count first."""
    as_of = as_of or utc_now()
    return (
        _prune_partitions_before(readings, as_of - PIE_SPAN)
        .filter(in_last_day(as_of))
        .groupBy(condition_label().alias("condition_label"))
        .agg(count("*").alias("city_count"))
        .orderBy(desc("city_count"), "condition_label")
    )


def temperature_bands(readings: DataFrame) -> DataFrame:
    """Count readings and distinct cities per local day and gauge temperature band."""
    return readings.groupBy(
        col("event_time").cast("date").alias("event_date"),
        temperature_band(col("temperature_2m")).alias("band"),
    ).agg(count("*").alias("readings"), count_distinct("city").alias("city_names"))


def temp_rain_per_utc_hour(readings: DataFrame) -> DataFrame:
    """Compute the hourly chart in UTC from deduplicated readings, weighting cities equally."""
    return (
        deduplicate_by_utc_time(readings, "temperature_2m", "precipitation")
        .groupBy("city", hour_start(col("utc_time")).alias("utc_hour"))
        .agg(avg("temperature_2m").alias("temp"), F.sum("precipitation").alias("rain"))
        .groupBy("utc_hour")
        .agg(
            count("*").alias("city_names"),
            avg("temp").alias("temp"),
            avg("rain").alias("rain_per_city"),
        )
    )


def current_conditions(
    cities: DataFrame, readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest reading for each city name in `cities` at the UTC time `as_of`.

    A city is flagged as stale if it has no reading or its latest is at least an hour old.
    """
    as_of = as_of or utc_now()
    readings_as_of = readings.select(
        "city",
        "id",
        clock.utc_time().alias("utc_time"),
        "temperature_2m",
        "weathercode",
    ).filter(col("utc_time") <= timestamp_ntz_literal(as_of))
    latest = keep_last(readings_as_of, ["city"], ["utc_time", "id"]).select(
        "city",
        col("id").alias("reading_id"),
        "utc_time",
        "temperature_2m",
        (timestamp_ntz_literal(as_of) - col("utc_time"))
        .cast("bigint")
        .alias("age_seconds"),
        condition_label().alias("condition_label"),
    )
    is_fresh = col("utc_time") > timestamp_ntz_literal(as_of - GAUGE_SPAN)
    city_names = cities.select("city").distinct()
    return city_names.join(latest, "city", "left").withColumn(
        "stale", ~is_fresh.eqNullSafe(True)
    )


def conditions_history(readings: DataFrame) -> DataFrame:
    """Compute the conditions pie chart over a 24-hour sliding window ending at each full hour.

    Readings are pre-aggregated by hour, so only the counts are exploded into their windows.
    """
    event_time = col("event_time")
    hourly_counts = (
        readings.filter(event_time.isNotNull())
        .groupBy(
            clock.ceil_period_index(event_time, HOUR).alias("first_pie"),
            (clock.period_index(event_time, HOUR) + PIE_HOURS).alias("last_pie"),
            condition_label().alias("condition_label"),
        )
        .agg(count("*").alias("readings"))
    )
    window_total = F.sum("readings").over(Window.partitionBy("as_of"))
    return (
        hourly_counts.withColumn("hour_no", explode(sequence("first_pie", "last_pie")))
        .groupBy(
            clock.period_start(col("hour_no"), HOUR).alias("as_of"), "condition_label"
        )
        .agg(F.sum("readings").alias("readings"))
        .withColumn("share", col("readings") / window_total)
    )


def _prune_partitions_before(readings: DataFrame, start: datetime) -> DataFrame:
    """Prune partitions before the date of `start` if the table is partitioned by `event_date`."""
    if "event_date" not in readings.columns:
        return readings
    return readings.filter(col("event_date") >= start.date())
