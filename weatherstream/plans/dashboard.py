"""Write the four dashboard panels as small tables for a reporting tool."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from weatherstream.analytics.panels import (
    GAUGE_SPAN,
    PIE_SPAN,
    in_last_day,
    in_last_hour,
)
from weatherstream.functions.clock import day_start, hour_start, utc_now
from weatherstream.functions.weather import condition_label
from weatherstream.scratch import materialise
from weatherstream.sources.database import ReadingsDatabase
from weatherstream.sources.tables import TableSpec

AREA = TableSpec(
    "area", {"date": "timestamp_ntz", "total_records": "bigint"}, packed=False
)
COMBO = TableSpec(
    "combo",
    {"time": "timestamp_ntz", "temp": "double", "rain_intensity": "double"},
    packed=False,
)
GAUGE = TableSpec("gauge", {"avg_temp": "double"}, packed=False)
PIE = TableSpec(
    "pie", {"condition_label": "string", "city_count": "bigint"}, packed=False
)

_STACKED_COLUMN_NAMES = {
    "date": "bucket",
    "time": "bucket",
    "total_records": "row_count",
    "city_count": "row_count",
    "avg_temp": "temp",
}


def refresh(readings: DataFrame, folder: str, as_of: datetime | None = None) -> None:
    """Overwrite the panel tables under `folder`. `as_of` defaults to the current UTC time.

    All four panels are derived from one hourly summary built in a single scan, so they stay
    consistent even during concurrent appends to the readings table.
    """
    as_of = as_of or utc_now()
    summary = readings.groupBy(
        hour_start(col("event_time")).alias("time"),
        in_last_hour(as_of).alias("on_gauge"),
        when(in_last_day(as_of), condition_label()).alias("condition_label"),
    ).agg(
        count("*").alias("rows"),
        F.sum("temperature_2m").alias("temp_sum"),
        count("temperature_2m").alias("temp_count"),
        F.sum("precipitation").alias("precipitation"),
    )
    _write_panels(materialise(summary), folder)


def refresh_from_database(
    spark: SparkSession,
    database: ReadingsDatabase,
    folder: str,
    as_of: datetime | None = None,
) -> None:
    """Like `refresh`, but push the hourly aggregation down to the database."""
    as_of = as_of or utc_now()
    totals = database.hourly_totals(spark, as_of - GAUGE_SPAN, as_of - PIE_SPAN)
    summary = totals.withColumn(
        "condition_label", when(col("in_pie"), condition_label())
    )
    _write_panels(materialise(summary), folder)


def _write_panels(summary: DataFrame, folder: str) -> None:
    avg_temp = try_divide(F.sum("temp_sum"), F.sum("temp_count"))
    by_day = summary.groupBy(day_start(col("time")).alias("date"))
    by_label = summary.filter(col("condition_label").isNotNull()).groupBy(
        "condition_label"
    )
    rain_intensity = F.sum("precipitation").alias("rain_intensity")

    AREA.under(folder).replace(by_day.agg(F.sum("rows").alias("total_records")))
    COMBO.under(folder).replace(
        summary.groupBy("time").agg(avg_temp.alias("temp"), rain_intensity)
    )
    GAUGE.under(folder).replace(
        summary.filter("on_gauge").agg(avg_temp.alias("avg_temp"))
    )
    PIE.under(folder).replace(by_label.agg(F.sum("rows").alias("city_count")))


def read_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Union all panel tables, tagging rows with their `panel`. Missing columns are null."""
    panels = [
        spec.under(folder)
        .read(spark)
        .withColumnsRenamed(_STACKED_COLUMN_NAMES)
        .withColumn("panel", lit(spec.name))
        for spec in (AREA, COMBO, GAUGE, PIE)
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels
    )
    return combined.select(
        "panel", "bucket", "condition_label", "row_count", "temp", "rain_intensity"
    )
