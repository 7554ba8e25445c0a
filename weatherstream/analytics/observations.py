"""Remove duplicates and superseded revisions from the append-only readings data.

Each function keeps the most recently stored row (highest `id`) per key, and projects to the
requested columns before the shuffle.
"""

from pyspark.sql import Column, DataFrame

from weatherstream.functions.clock import utc_time
from weatherstream.functions.geo import valid_coordinates
from weatherstream.operators.dedupe import keep_last, keep_last_stored
from weatherstream.schemas import OBSERVATION_KEY


def deduplicate_by_local_time(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest row per `city` and local `event_time`, with its `id` and `columns`."""
    valid_readings = readings.filter("city IS NOT NULL AND event_time IS NOT NULL")
    return keep_last(
        valid_readings.select("id", *OBSERVATION_KEY, *columns), OBSERVATION_KEY, ["id"]
    )


def deduplicate_by_utc_time(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest row per `city` and `utc_time`, keeping hours repeated by DST distinct."""
    valid_readings = _with_utc_time(readings).filter("city IS NOT NULL")
    key_columns = ["city", "utc_time"]
    return keep_last_stored(
        valid_readings.select("id", *key_columns, *columns), key_columns, ["id"]
    )


def deduplicate_by_site(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest row per valid `latitude`, `longitude` and `utc_time`, ignoring city."""
    valid_readings = _with_utc_time(readings).filter(valid_coordinates())
    key_columns = ["latitude", "longitude", "utc_time"]
    return keep_last(
        valid_readings.select("id", *key_columns, *columns), key_columns, ["id"]
    )


def _with_utc_time(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(
        "event_time IS NOT NULL AND utc_offset_seconds IS NOT NULL"
    )
    return valid_readings.withColumn("utc_time", utc_time())
