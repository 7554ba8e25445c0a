"""Final aggregates per city and UTC hour, written after a grace period and never updated.

Each partition must arrive roughly in send order, but one may be far ahead of another.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from weatherstream.functions.clock import (
    HOUR,
    hour_start,
    seconds_interval,
    utc_time,
    timestamp_ntz_literal,
)
from weatherstream.operators.dedupe import keep_last
from weatherstream.operators.envelopes import decode
from weatherstream.schemas import MESSAGE_COLUMNS, MESSAGE_POSITION, SENDING_ORDER
from weatherstream.scratch import cached
from weatherstream.sources import files
from weatherstream.sources.tables import BY_LOAD, TableSpec, Table
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start
from weatherstream.streaming.topic_clock import EndOffsetsProvider, advance_clock

CLOSED_HOURS = TableSpec(
    "closed_hours",
    {
        "city": "string",
        "utc_hour": "timestamp_ntz",
        "readings": "bigint",
        "avg_temp": "double",
        "precipitation_sum": "double",
    },
    [BY_LOAD],
)
LATE_MESSAGES = TableSpec(
    "late_messages",
    {**MESSAGE_COLUMNS, "city": "string", "utc_time": "timestamp_ntz"},
    [BY_LOAD],
)

# The latest version of each observation whose hourly window is still open.
_OPEN_HOURS_STATE = TableSpec(
    "open_hours",
    {
        "city": "string",
        "utc_time": "timestamp_ntz",
        "temperature_2m": "double",
        "precipitation": "double",
        **MESSAGE_POSITION,
    },
)
_MAX_TIMESTAMP = datetime(9999, 12, 31)


def close_hours(
    messages: DataFrame,
    closed_table: Table,
    late_table: Table,
    progress: CheckpointConfig,
    ends: EndOffsetsProvider = dict,
    grace_period_seconds: int = HOUR,
    watermark_delay_seconds: int = 600,
) -> StreamingQuery:
    """Append each hourly aggregate to `closed_table` once, and late messages to `late_table`.

    A window accepts messages sent within `grace_period_seconds` of its end. It is finalised and
    evicted from state once the topic watermark passes that deadline by `watermark_delay_seconds`.
    If `ends` provides end offsets, the watermark waits for partitions with unread messages.
    Messages for an already closed window also go to `late_table`, so none is silently dropped.
    """
    utc_hour = hour_start(col("utc_time"))
    deadline = utc_hour + seconds_interval(HOUR + grace_period_seconds)

    def is_closed_at(watermark: datetime) -> Column:
        return deadline <= timestamp_ntz_literal(watermark) - seconds_interval(
            watermark_delay_seconds
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            watermark = advance_clock(batch, batch_df, ends)
            valid_df = batch_df.filter(col("utc_time") <= col("sent_at")).dropna(
                subset="city"
            )
            is_late = (col("sent_at") >= deadline) | is_closed_at(watermark.before)
            batch.append_once(valid_df.filter(is_late), late_table)

            on_time_df = valid_df.filter(~is_late).select(*_OPEN_HOURS_STATE.columns)
            versions_df = on_time_df.union(batch.carried_over(_OPEN_HOURS_STATE))
            with cached(
                keep_last(versions_df, ["city", "utc_time"], SENDING_ORDER)
            ) as latest_df:
                is_closed = is_closed_at(watermark.after)
                by_city_hour = latest_df.filter(is_closed).groupBy(
                    "city", utc_hour.alias("utc_hour")
                )
                hourly_df = by_city_hour.agg(
                    count("*").alias("readings"),
                    avg("temperature_2m").alias("avg_temp"),
                    F.sum("precipitation").alias("precipitation_sum"),
                )
                batch.append_once(hourly_df, closed_table)
                batch.carry_over(latest_df.filter(~is_closed), _OPEN_HOURS_STATE)

    spark = messages.sparkSession
    end_markers_df = files.stream_parquet(
        spark, _get_end_marker_path(progress), "sent_at timestamp_ntz"
    )
    decoded_df = decode(messages).withColumn("utc_time", utc_time())
    decoded_df = decoded_df.select(*(LATE_MESSAGES.columns | _OPEN_HOURS_STATE.columns))
    return start(
        decoded_df.unionByName(end_markers_df, allowMissingColumns=True),
        process_batch,
        progress,
    )


def end_stream(spark: SparkSession, progress: CheckpointConfig) -> None:
    """Write an end-of-stream marker, so all windows close once the topic is fully consumed."""
    marker_df = spark.range(0, 1, 1, 1).select(
        timestamp_ntz_literal(_MAX_TIMESTAMP).alias("sent_at")
    )
    marker_df.write.mode("append").parquet(_get_end_marker_path(progress))


def _get_end_marker_path(progress: CheckpointConfig) -> str:
    return f"{progress.checkpoint}/end"
