"""Long-term archives of landed objects and readings, partitioned by day."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length

from weatherstream.functions.clock import timestamp_ntz_literal
from weatherstream.plans.readings import POSITION_ID
from weatherstream.schemas import READING_MAX_LENGTHS, STORED_READING_COLUMNS
from weatherstream.sources.landing import BY_KEY_DATE, OBJECT_COLUMNS
from weatherstream.sources.tables import TableSpec, Table, partition_by_day

OBJECT_ARCHIVE = TableSpec(
    "landing_archive", {**OBJECT_COLUMNS, "landing_date": "date"}, [BY_KEY_DATE]
)
READINGS_ARCHIVE = TableSpec(
    "readings_archive",
    {**STORED_READING_COLUMNS, "event_date": "date"},
    [partition_by_day("event_time", "event_date")],
    READING_MAX_LENGTHS,
    lanes=4,
)
# Readings archive for the consumer's table, whose IDs are derived from topic positions.
CONSUMED_ARCHIVE = replace(
    READINGS_ARCHIVE, columns=READINGS_ARCHIVE.columns | {"id": POSITION_ID}
)


def write_daily_partitions(
    df: DataFrame, archive: Table, days: Sequence[date] | None = None
) -> None:
    """Write `df`, optionally filtered to `days`, to either archive as a few large files per day.

    Only the partitions being written are overwritten; all others are left unchanged.
    """
    if days is not None:
        df = df.filter(archive.layout.partitions[0].value().isin(list(days)))
    archive.replace(df)


def readings_between(
    spark: SparkSession, archive: Table, start: datetime, end: datetime
) -> DataFrame:
    """Return archived readings with local time in [`start`, `end`), using partition pruning."""
    event_time = col("event_time")
    partition_filter = col("event_date").between(
        start.date(), (end - datetime.resolution).date()
    )
    time_filter = (event_time >= timestamp_ntz_literal(start)) & (
        event_time < timestamp_ntz_literal(end)
    )
    return archive.read(spark).filter(partition_filter & time_filter)


def object_inventory(archive_df: DataFrame) -> DataFrame:
    """Summarise the object archive by day: object count, total bytes and key range."""
    return archive_df.groupBy("landing_date").agg(
        count("*").alias("objects"),
        F.sum(octet_length("body_text")).alias("body_bytes"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
    )


def readings_inventory(archive_df: DataFrame) -> DataFrame:
    """Summarise the readings archive by day: row and distinct city counts, ID and time ranges."""
    return archive_df.groupBy("event_date").agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_distinct("city").alias("city_names"),
    )
