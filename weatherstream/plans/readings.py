"""Maintenance of readings tables: cleaning, deduplication, backfills and merges."""

import operator
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from weatherstream.functions.clock import to_micros, timestamp_ntz_literal
from weatherstream.functions.weather import CELSIUS, PLAUSIBLE_CELSIUS
from weatherstream.operators.dedupe import keep_last, keep_last_stored
from weatherstream.operators.envelopes import decode, is_observation, storable_readings
from weatherstream.operators.portions import (
    aggregate_with_salting,
    estimate_task_count,
    estimate_tasks_and_hot_keys,
)
from weatherstream.plans.merging import upsert_with_report
from weatherstream.schemas import (
    MESSAGE_POSITION,
    OBSERVATION_KEY,
    READING_COLUMNS,
    SENDING_ORDER,
    STORED_READING_COLUMNS,
)
from weatherstream.scratch import cached
from weatherstream.sources.landing import OBJECT_COLUMNS
from weatherstream.sources.tables import BY_LOAD, TableSpec, Table, partition_by_day

# Append-only table written by the consumer. The message position is null for backfilled rows.
# Its many load partitions would overload a catalog, so string lengths are checked at decode time.
READINGS = TableSpec(
    "weather_readings",
    {**READING_COLUMNS, **MESSAGE_POSITION, "event_date": "date", "load_id": "string"},
    [partition_by_day("event_time", "event_date"), BY_LOAD],
    packed=False,
)
KEYED_READINGS = TableSpec(
    "keyed_readings",
    {**READING_COLUMNS, **MESSAGE_POSITION},
    [partition_by_day("event_time")],
    lanes=4,
)
UNIQUE_READINGS = TableSpec(
    "unique_readings", {**STORED_READING_COLUMNS, "copies": "bigint"}, packed=False
)
CLEAN_READINGS = TableSpec("clean_readings", STORED_READING_COLUMNS, packed=False)
IMPOSSIBLE_READINGS = TableSpec("impossible_readings", STORED_READING_COLUMNS)
UNUSABLE_OBJECTS = TableSpec("unusable_objects", {**OBJECT_COLUMNS, "reason": "string"})

POSITION_ID = "decimal(38,0)"
# Position ID format: epoch microseconds, partition, offset, and a hash of the load ID.
_POSITION_DIGITS = "%d%04d%013d%05d"
_NON_NEGATIVE_RANGE = (0, float("inf"))

# Physically possible (min, max) range of each measure, inclusive.
VALID_RANGES = {
    "temperature_2m": PLAUSIBLE_CELSIUS,
    "relative_humidity_2m": (0, 100),
    "is_day": (0, 1),
    "precipitation": _NON_NEGATIVE_RANGE,
    "rain": _NON_NEGATIVE_RANGE,
    "showers": _NON_NEGATIVE_RANGE,
    "snowfall": _NON_NEGATIVE_RANGE,
    "cloud_cover": (0, 100),
    "pressure_msl": (850, 1100),
    "wind_speed_10m": _NON_NEGATIVE_RANGE,
    "wind_direction_10m": (0, 360),
    "wind_gusts_10m": _NON_NEGATIVE_RANGE,
}


def with_ids(readings: DataFrame) -> DataFrame:
    """Add an `id` column to `READINGS` rows, which reports use to select the latest revision.

    IDs increase with `sent_at`, then partition, then offset. Each is derived from its row alone,
    which requires a wide decimal but avoids a sort. Replays of a message differ in the trailing
    load hash; once compaction makes them identical in every column, their IDs match too.
    Rows not ingested from the topic get negative IDs, so any message takes precedence over them.
    """
    epoch_micros = to_micros(col("sent_at")) - to_micros(
        timestamp_ntz_literal("1970-01-01")
    )
    load_hash = pmod(xxhash64("load_id"), lit(100_000))
    position = [greatest(epoch_micros, lit(0)), "partition_no", "offset_no", load_hash]
    content_hash = bitwise_not(
        shiftrightunsigned(xxhash64(*READING_COLUMNS, "load_id"), 1)
    )
    id_string = when(col("offset_no").isNull(), content_hash.cast("string")).otherwise(
        format_string(_POSITION_DIGITS, *position)
    )
    return readings.withColumn("id", id_string.cast(POSITION_ID))


def compact_days(spark: SparkSession, readings: Table, days: Sequence[date]) -> None:
    """Compact the small load partitions of a `READINGS` table into one for each of `days`.

    No consumer may write to those days during compaction or have an unfinished batch for them.
    """
    for day in days:
        readings.rewrite_partition(
            spark, day, lambda df: df.withColumn("load_id", lit("compacted"))
        )


def quarantine_out_of_range(
    readings: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Write readings with any out-of-range value to `quarantine` and the rest to `clean`."""
    any_out_of_range = reduce(operator.or_, map(_is_out_of_range, VALID_RANGES))
    quarantine.replace(readings.filter(any_out_of_range))
    clean.replace(readings.filter(~any_out_of_range.eqNullSafe(True)))


def impossible_values(readings: DataFrame) -> DataFrame:
    """Return one row per reading and measure whose value is outside its valid range."""
    violations = [
        when(_is_out_of_range(measure), col(measure).cast("double")).alias(measure)
        for measure in VALID_RANGES
    ]
    return (
        readings.select("id", *OBSERVATION_KEY, *violations)
        .unpivot(["id", *OBSERVATION_KEY], list(VALID_RANGES), "measure", "bad_value")
        .filter(col("bad_value").isNotNull())
        .select("id", "measure", *OBSERVATION_KEY, "bad_value")
    )


def without_repeats(readings: DataFrame) -> DataFrame:
    """Deduplicate by city and local time, keeping the last stored row and a count of `copies`.

    Rows with a null city or time are never treated as duplicates and are all retained.
    """
    copies = count("*").alias("copies")
    null_key_rows = readings.filter(~is_observation()).withColumn("copies", lit(1))
    latest = keep_last_stored(
        readings.filter(is_observation()), OBSERVATION_KEY, ["id"], copies
    )
    return latest.union(null_key_rows)


def backfill(objects: DataFrame, readings: Table, quarantine: Table) -> DataFrame:
    """Append landed observations that are missing from a `READINGS` table, and return them.

    `objects` holds the current objects in the landing zone. Those that do not decode to a valid
    reading with a city and a time are written to `quarantine`.
    """
    load_id = f"backfill-{uuid.uuid4().hex}"
    reason = coalesce("reason", when(~is_observation(), "no_city_or_time"))
    decoded = (
        decode(objects.select(*OBJECT_COLUMNS), "body_text")
        .withColumn("reason", reason)
        .withColumn("body_text", when(col("reason").isNotNull(), col("body_text")))
    )
    with cached(decoded):
        rejected = decoded.filter(col("reason").isNotNull())
        quarantine.insert_missing(rejected, ["object_key", "put_id"])
        valid = decoded.filter(col("reason").isNull()).select(
            "put_id", *READING_COLUMNS
        )
        latest = keep_last(valid, OBSERVATION_KEY, ["put_id"])
        readings.insert_missing(_with_load_metadata(latest, load_id), OBSERVATION_KEY)
    inserted = readings.read(objects.sparkSession).filter(col("load_id") == load_id)
    return inserted.select(*READING_COLUMNS)


def import_readings(
    source: DataFrame, readings: Table, load_id: str = "import"
) -> None:
    """Copy readings from another store into a `READINGS` table as a single replaceable load.

    Each write task sorts its rows by day, so large inputs are range-partitioned by time first.
    """
    if num_tasks := estimate_task_count(source):
        range_columns = [
            name for name in ("event_time", "city", "id") if name in source.columns
        ]
        source = source.repartitionByRange(num_tasks, *range_columns)
    readings.replace(_with_load_metadata(source, load_id))


def build_keyed_table(source: DataFrame, keyed: Table) -> None:
    """Write the last stored row of every observation to a `KEYED_READINGS` table.

    Large inputs are range-partitioned by time, so a single shuffle both co-locates duplicates
    and clusters the rows by day.
    """
    observations = source.filter(is_observation())
    range_columns = ["event_time", "city"]
    num_tasks, hot_keys = estimate_tasks_and_hot_keys(observations, range_columns)
    deduplicate = partial(keep_last, keys=OBSERVATION_KEY, order=["id"])
    latest = aggregate_with_salting(
        observations,
        num_tasks,
        range_columns,
        deduplicate,
        ["id"],
        in_order=True,
        hot_keys=hot_keys,
    )
    keyed.replace(_with_null_position(latest), arranged=num_tasks is not None)


def merge_messages(messages: DataFrame, keyed: Table) -> DataFrame:
    """Upsert the latest message per observation into `keyed` and report each row's merge action.

    An older message never overwrites a row from a newer one, so batches may arrive out of order.
    """
    observations = storable_readings(messages.drop("msg_key")).filter(is_observation())
    latest = keep_last(observations, OBSERVATION_KEY, SENDING_ORDER)
    report = upsert_with_report(keyed, latest, OBSERVATION_KEY, SENDING_ORDER)
    return report.drop("changed_columns", *MESSAGE_POSITION)


def _with_load_metadata(df: DataFrame, load_id: str) -> DataFrame:
    return _with_null_position(df).withColumn("load_id", lit(load_id))


def _with_null_position(df: DataFrame) -> DataFrame:
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in MESSAGE_POSITION.items()
    }
    return df.withColumns(null_columns)


def _is_out_of_range(measure: str) -> Column:
    out_of_range = ~col(measure).between(*VALID_RANGES[measure])
    if measure == "temperature_2m":
        return out_of_range & (col("temperature_unit") == CELSIUS)
    return out_of_range
