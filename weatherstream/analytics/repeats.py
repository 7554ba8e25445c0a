"""Reports on duplicates in the append-only readings table: revised values and aggregate bias.

Observations are keyed by city, coordinates and UTC time, so neither cities with the same name
nor the repeated hour at the end of daylight saving time count as duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    isnull,
    try_divide,
    when,
    xxhash64,
)

from weatherstream.functions.clock import hour_start
from weatherstream.operators.dedupe import keep_last
from weatherstream.operators.joins import lookup_join
from weatherstream.schemas import MEASURES
from weatherstream.scratch import materialise

_OBSERVATION_KEY = ["city", "latitude", "longitude", "event_time", "utc_offset_seconds"]


def revisions(readings: DataFrame) -> DataFrame:
    """Find observations with conflicting duplicates and list the measures that differ.

    A first pass compares row hashes, so only the few revised rows are shuffled in full.
    """
    content_hash = xxhash64(*MEASURES, *[isnull(name) for name in MEASURES])
    revised_keys = materialise(
        readings.dropna(subset=_OBSERVATION_KEY)
        .groupBy(*_OBSERVATION_KEY)
        .agg((F.min(content_hash) < F.max(content_hash)).alias("revised"))
        .filter("revised")
    )
    changed_measures = concat_ws(
        ",", *[when(_has_multiple_values(name), name) for name in sorted(MEASURES)]
    )
    return (
        lookup_join(readings, revised_keys, _OBSERVATION_KEY, ["id"], "left_semi")
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            changed_measures.alias("changed_measures"),
        )
        .filter(col("changed_measures") != "")
    )


def chart_bias(readings: DataFrame) -> DataFrame:
    """Compare the hourly chart's metrics per local hour before and after deduplication.

    Deduplication keeps the last stored row per observation. Rows with a null key column can't be
    checked for duplicates and are excluded from both results.
    """
    measures = ["temperature_2m", "precipitation"]
    observations = keep_last(
        readings.dropna(subset=_OBSERVATION_KEY).select(
            "id", *_OBSERVATION_KEY, *measures
        ),
        _OBSERVATION_KEY,
        ["id"],
        count("*").alias("copies"),
        F.sum("temperature_2m").alias("temp_sum"),
        count("temperature_2m").alias("temp_count"),
        F.sum("precipitation").alias("rain_sum"),
    )
    return observations.groupBy(hour_start(col("event_time")).alias("time")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("observations"),
        try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("temp_with_repeats"),
        avg("temperature_2m").alias("temp"),
        F.sum("rain_sum").alias("rain_with_repeats"),
        F.sum("precipitation").alias("rain_intensity"),
    )


def _has_multiple_values(column: str) -> Column:
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | (F.min(column) < F.max(column))
