"""Incrementally maintained rollup of readings by city and local hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, try_divide

from weatherstream.functions.clock import hour_start
from weatherstream.operators.envelopes import is_observation, storable_readings
from weatherstream.plans.merging import (
    INCREMENT_COLUMNS,
    IncrementId,
    merge_totals,
    plus,
)
from weatherstream.sources.tables import TableSpec, Table, partition_by_day

METRIC_COLUMNS = {
    "city": "string",
    "hour_start": "timestamp_ntz",
    "readings": "bigint",
    "new_readings": "bigint",
    "avg_temp": "double",
    "min_temp": "double",
    "max_temp": "double",
    "precipitation_sum": "double",
}
HOURLY_ROLLUP = TableSpec(
    "hourly_rollup",
    {
        **METRIC_COLUMNS,
        "temp_sum": "double",
        "temp_count": "bigint",
        **INCREMENT_COLUMNS,
    },
    [partition_by_day("hour_start")],
)

_KEY = ("city", "hour_start")
_TOTALS = {
    "readings": plus,
    "new_readings": plus,
    "temp_sum": plus,
    "temp_count": plus,
    "min_temp": least,
    "max_temp": greatest,
    "precipitation_sum": plus,
}


def bootstrap_rollup(readings: DataFrame, rollup: Table) -> None:
    """Initialise the rollup from the readings table. Later updates do not read that table."""
    _merge_readings(readings, rollup, IncrementId("stored"), are_new=False)


def add_messages(messages: DataFrame, rollup: Table, increment_id: IncrementId) -> None:
    """Merge `messages` into the rollup once per `increment_id`, rewriting only affected days."""
    _merge_readings(storable_readings(messages), rollup, increment_id, are_new=True)


def _merge_readings(
    readings: DataFrame, rollup: Table, increment_id: IncrementId, are_new: bool
) -> None:
    increment = (
        readings.filter(is_observation())
        .groupBy("city", hour_start(col("event_time")).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            count_if(lit(are_new)).alias("new_readings"),
            F.sum("temperature_2m").alias("temp_sum"),
            count("temperature_2m").alias("temp_count"),
            F.min("temperature_2m").alias("min_temp"),
            F.max("temperature_2m").alias("max_temp"),
            F.sum("precipitation").alias("precipitation_sum"),
        )
    )
    derived_columns = {"avg_temp": try_divide("temp_sum", "temp_count")}
    merge_totals(rollup, increment, increment_id, _KEY, _TOTALS, derived_columns)
