"""Parse and flatten JSON envelopes from the topic or the landing area into readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from weatherstream.functions.clock import parse_local_minute
from weatherstream.functions.evaluation import evaluate_once
from weatherstream.functions.json_text import is_object, parse_object
from weatherstream.functions.text import exceeds_limits, decode_utf8
from weatherstream.schemas import (
    ENVELOPE_SECTIONS,
    MEASURES,
    READING_MAX_LENGTHS,
    STATION_COLUMNS,
    struct_of,
)

ENVELOPE_FIELDS = {
    **STATION_COLUMNS,
    **{section: struct_of(fields) for section, fields in ENVELOPE_SECTIONS.items()},
}


def decode(df: DataFrame, column: str = "msg_value") -> DataFrame:
    """Parse the envelope in `column`, adding the 27 reading columns and the validation result.

    `well_formed` is true if the value is a single UTF-8 JSON object whose declared fields match
    the schema; otherwise the reading columns are null. `reason` holds the rejection reason
    (`not_json_object`, `wrong_type` or `too_long`), and is null for valid envelopes and null
    values. Supports both batch and streaming DataFrames.
    """
    text = decode_utf8(col(column))
    flattened_df = df.withColumn(
        "_envelope", evaluate_once(parse_object(text, ENVELOPE_FIELDS))
    ).select(
        *df.columns,
        *[f"_envelope.{name}" for name in STATION_COLUMNS],
        parse_local_minute(col("_envelope.current.time")).alias("event_time"),
        col("_envelope.current.interval").alias("interval_sec"),
        *[f"_envelope.current.{name}" for name in MEASURES],
        col("_envelope.current_units.temperature_2m").alias("temperature_unit"),
        col("_envelope.current_units.wind_speed_10m").alias("wind_speed_unit"),
        col("_envelope").isNotNull().alias("well_formed"),
    )
    reason = (
        when(col("well_formed"), when(exceeds_limits(READING_MAX_LENGTHS), "too_long"))
        .when(is_object(text), "wrong_type")
        .when(col(column).isNotNull(), "not_json_object")
    )
    return flattened_df.withColumn("reason", reason)


def is_storable() -> Column:
    """Return whether a decoded row is well-formed and within the readings table's length limits."""
    return col("well_formed") & ~coalesce(
        exceeds_limits(READING_MAX_LENGTHS), lit(False)
    )


def is_observation() -> Column:
    """Return whether a reading's key columns, `city` and `event_time`, are both non-null."""
    return col("city").isNotNull() & col("event_time").isNotNull()


def well_formed_readings(df: DataFrame, column: str = "msg_value") -> DataFrame:
    """Return the readings from well-formed envelopes, keeping the other columns of `df`."""
    return (
        decode(df, column).filter("well_formed").drop(column, "well_formed", "reason")
    )


def storable_readings(df: DataFrame, column: str = "msg_value") -> DataFrame:
    """Like `well_formed_readings`, but also drop readings that exceed the string length limits."""
    return (
        decode(df, column).filter(is_storable()).drop(column, "well_formed", "reason")
    )
