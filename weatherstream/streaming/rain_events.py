"""Sessionize readings into precipitation events per city, allowing arbitrarily late data.

Spark's session windows drop rows older than the watermark. Here a late reading may extend an
existing event or merge two, so readings with precipitation are stored in a table partitioned by
day, and each batch rebuilds only the events near its own readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from weatherstream.functions.clock import DAY, MINUTE, seconds_interval, utc_time
from weatherstream.operators.envelopes import well_formed_readings
from weatherstream.operators.series import runs
from weatherstream.scratch import materialise
from weatherstream.sources.tables import TableSpec, Table, partition_by_day
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start

# `absorbed` soft-deletes an event whose start time changed or that merged into an earlier one.
RAIN_EVENTS = TableSpec(
    "rain_events",
    {
        "city": "string",
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
        "readings": "bigint",
        "precipitation_sum": "double",
        "peak": "double",
        "absorbed": "boolean",
    },
    [partition_by_day("first_time")],
)
_WET_READINGS = TableSpec(
    "wet_readings",
    {"city": "string", "utc_time": "timestamp_ntz", "precipitation": "double"},
    [partition_by_day("utc_time")],
)
# The maximum number of day boundaries any event crosses; bounds the lookback for event starts.
_LONGEST_EVENT_STATE = TableSpec("longest_event", {"days": "int"}, packed=False)
_EVENT_KEY = ["city", "first_time"]


def track_events(
    messages: DataFrame,
    events: Table,
    progress: CheckpointConfig,
    max_pause: int = 30 * MINUTE,
) -> StreamingQuery:
    """Upsert one row per session of precipitation readings at most `max_pause` seconds apart."""
    history_table = _WET_READINGS.under(progress.checkpoint)
    wet_readings_df = (
        well_formed_readings(messages)
        .filter(col("precipitation") > 0)
        .select("city", utc_time().alias("utc_time"), "precipitation")
        .dropna()
    )

    def process_batch(batch: MicroBatch) -> None:
        new_readings_df = materialise(_deduplicate_readings(batch.rows))
        history_table.merge(
            new_readings_df,
            lambda target_df, source_df: _deduplicate_readings(
                target_df.unionByName(source_df)
            ),
        )
        events.recover(batch.spark)
        durations_df = (
            batch.carried_over(_LONGEST_EVENT_STATE)
            if batch.number
            else _get_event_durations(events.read(batch.spark))
        )
        if events.exists(batch.spark):
            candidates_df = filter_unabsorbed_events(
                _find_candidate_events(new_readings_df, events, durations_df, max_pause)
            )
            updates_df = materialise(
                _rebuild_affected_events(
                    new_readings_df, history_table, candidates_df, max_pause
                )
            )
        else:
            updates_df = materialise(_sessionize_readings(new_readings_df, max_pause))
        batch.carry_over(
            durations_df.union(_get_event_durations(updates_df)).agg(
                F.max("days").alias("days")
            ),
            _LONGEST_EVENT_STATE,
        )
        events.upsert(updates_df, _EVENT_KEY)

    return start(wet_readings_df, process_batch, progress)


def filter_unabsorbed_events(events: DataFrame) -> DataFrame:
    """Return the `RAIN_EVENTS` rows that are not soft-deleted, including ongoing events."""
    return events.filter(~col("absorbed")).drop("absorbed")


def _get_event_durations(events: DataFrame) -> DataFrame:
    return events.select(datediff("last_time", "first_time").alias("days"))


def _find_candidate_events(
    new_readings_df: DataFrame, events: Table, durations_df: DataFrame, max_pause: int
) -> DataFrame:
    """Read the day partitions that could contain events affected by the new readings."""
    reading_time = col("utc_time")
    lookback_seconds = DAY * (durations_df.agg(F.max("days")).first()[0] or 0)
    days_df = _explode_city_days(
        new_readings_df,
        reading_time - seconds_interval(lookback_seconds + max_pause),
        reading_time + seconds_interval(max_pause),
    )
    return events.read_around(days_df.select(col("day").alias("first_time")))


def _rebuild_affected_events(
    new_readings_df: DataFrame,
    history_table: Table,
    candidates_df: DataFrame,
    max_pause: int,
) -> DataFrame:
    """Rebuild from history the events overlapping any (city, day) near a new reading."""
    max_gap = seconds_interval(max_pause)
    reading_time = col("utc_time")
    affected_days_df = materialise(
        _explode_city_days(
            new_readings_df, reading_time - max_gap, reading_time + max_gap
        )
    )
    earliest_day_start = new_readings_df.agg(
        F.min((reading_time - max_gap).cast("date")).cast("timestamp_ntz")
    ).scalar()

    def filter_affected_events(events: DataFrame) -> DataFrame:
        days = sequence(col("first_time").cast("date"), col("last_time").cast("date"))
        event_days_df = events.filter(
            col("last_time") >= earliest_day_start
        ).withColumn("day", explode(days))
        return materialise(
            event_days_df.join(affected_days_df, ["city", "day"]).drop("day").distinct()
        )

    stale_df = filter_affected_events(candidates_df)
    spanned_days_df = _explode_city_days(stale_df, col("first_time"), col("last_time"))
    required_days_df = spanned_days_df.union(affected_days_df).distinct()
    readings_df = (
        history_table.read_around(required_days_df.select(col("day").alias("utc_time")))
        .withColumn("day", reading_time.cast("date"))
        .join(required_days_df, ["city", "day"], "left_semi")
    )
    rebuilt_df = filter_affected_events(_sessionize_readings(readings_df, max_pause))
    absorbed_df = stale_df.join(rebuilt_df, _EVENT_KEY, "left_anti").withColumn(
        "absorbed", lit(True)
    )
    return rebuilt_df.unionByName(absorbed_df)


def _explode_city_days(
    df: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    days = sequence(start_time.cast("date"), end_time.cast("date"))
    return df.select("city", explode(days).alias("day")).distinct()


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy("city", "utc_time").agg(
        F.max("precipitation").alias("precipitation")
    )


def _sessionize_readings(readings_df: DataFrame, max_pause: int) -> DataFrame:
    precipitation = col("precipitation")
    aggregations = {
        "precipitation_sum": (F.sum, precipitation),
        "peak": (F.max, precipitation),
    }
    sessions_df = runs(
        readings_df, ["city"], "utc_time", max_step=max_pause, totals=aggregations
    )
    return sessions_df.withColumn("absorbed", lit(False)).select(*RAIN_EVENTS.columns)
