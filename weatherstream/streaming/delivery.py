"""Match landed objects (puts) to the messages that published them to the topic.

A stream-stream join would pair every duplicate of a put with every duplicate of its message.
Running totals avoid that fan-out: a put's message count is the number of messages sent at or
after the put, minus the number sent after its deadline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from weatherstream.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    period_index,
    seconds_interval,
    timestamp_ntz_literal,
)
from weatherstream.operators.envelopes import (
    decode,
    is_observation,
    well_formed_readings,
)
from weatherstream.operators.joins import salted_join
from weatherstream.operators.running import with_preceding_totals
from weatherstream.schemas import MESSAGE_POSITION, OBSERVATION_KEY
from weatherstream.scratch import cached
from weatherstream.sources.tables import TableSpec, Table, partition_by_day
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start
from weatherstream.streaming.topic_clock import (
    MIN_TIMESTAMP,
    EndOffsetsProvider,
    advance_clock,
)

_PUT_COLUMNS = {"put_id": "bigint", "city": "string", "event_time": "timestamp_ntz"}
DELIVERIES = TableSpec(
    "deliveries",
    {
        **_PUT_COLUMNS,
        "messages": "bigint",
        "first_sent_at": "timestamp_ntz",
        "delay_ms": "bigint",
    },
    [partition_by_day("event_time")],
)

# Puts and messages that may still be matched. Messages have a null `put_id`.
_PENDING_STATE = TableSpec("waiting", {**_PUT_COLUMNS, "at": "timestamp_ntz"})
_OBSERVATION_TIME_KEY = [*OBSERVATION_KEY, "at"]


def track_deliveries(
    puts: DataFrame,
    messages: DataFrame,
    deliveries: Table,
    progress: CheckpointConfig,
    ends: EndOffsetsProvider = dict,
    max_delay_seconds: int = QUARTER_HOUR,
) -> StreamingQuery:
    """Upsert one row per put, counting its observation's messages sent within `max_delay_seconds`.

    Each stream must arrive in timestamp order, but either may run ahead of the other. A put is
    written immediately and updated until the topic watermark passes its deadline. If `ends`
    provides end offsets, the watermark waits for partitions with unread messages.
    """
    is_put = col("put_id").isNotNull()
    timestamp = col("at")
    max_delay = seconds_interval(max_delay_seconds)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("new", lit(True))
        pending_df = batch.carried_over(_PENDING_STATE)
        with cached(
            batch_df.unionByName(pending_df, allowMissingColumns=True)
        ) as combined_df:
            new_messages_df = combined_df.filter(col("new") & ~is_put)
            topic_watermark = timestamp_ntz_literal(
                advance_clock(batch, new_messages_df, ends).after
            )
            events_df = combined_df.filter(is_observation()).select(
                *_PENDING_STATE.columns
            )
            first_put_at, put_watermark = _get_time_bounds(events_df.filter(is_put))

            # Messages before the first put or after the last deadline can't match in this batch.
            candidates_df = events_df.filter(
                timestamp.between(first_put_at, put_watermark + max_delay)
            )
            counts_df = candidates_df.groupBy(
                *_OBSERVATION_TIME_KEY, is_put.alias("is_put")
            ).count()
            with cached(counts_df):
                matched_df = _match_puts_to_messages(
                    events_df.filter(is_put), counts_df, max_delay_seconds
                )
                deliveries.upsert(matched_df, ["put_id"])

            # Both streams are complete up to the earlier of the two watermarks.
            global_watermark = least(put_watermark, topic_watermark)
            batch.carry_over(
                events_df.filter(timestamp + max_delay >= global_watermark),
                _PENDING_STATE,
            )

    landed_df = well_formed_readings(puts, "body_text").withColumnRenamed(
        "put_at", "at"
    )
    sent_df = decode(messages).select(
        *OBSERVATION_KEY, *MESSAGE_POSITION, expr("sent_at AS at")
    )
    events_df = landed_df.select(*_PENDING_STATE.columns).unionByName(
        sent_df, allowMissingColumns=True
    )
    return start(events_df, process_batch, progress)


def _get_time_bounds(events_df: DataFrame) -> tuple[Column, Column]:
    """Return the min and max of `at` as literals, or `MIN_TIMESTAMP` if there are no events."""
    min_time, max_time = events_df.agg(
        F.min("at").cast("string"), F.max("at").cast("string")
    ).first()
    return timestamp_ntz_literal(min_time or MIN_TIMESTAMP), timestamp_ntz_literal(
        max_time or MIN_TIMESTAMP
    )


def _match_puts_to_messages(
    puts: DataFrame, counts_df: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Add the message count, first send time and delivery delay to each put.

    `counts_df` holds the put and message `count` per observation and timestamp, and is read twice.
    """
    deadline = col("at") + seconds_interval(max_delay_seconds)
    # In descending time order, ties sort as deadline (-1), then messages (0), then put (1).
    signs = when(col("is_put"), lit([-1, 1])).otherwise(lit([0]))
    sort_time = when(col("sign") < 0, deadline).otherwise(col("at"))
    timeline_df = counts_df.withColumn("sign", explode(signs)).withColumn(
        "time", sort_time
    )
    running_aggs = {
        "later": (F.sum, when(col("sign") == 0, col("count"))),
        "next_sent": (F.min, when(col("sign") == 0, col("time"))),
    }
    running_totals_df = with_preceding_totals(
        timeline_df,
        OBSERVATION_KEY,
        -period_index(col("time"), MINUTE),
        [desc("time"), "sign"],
        running_aggs,
    )
    is_on_time = col("next_sent") <= deadline
    delivery_stats_df = (
        running_totals_df.filter(col("sign") != 0)
        .groupBy(*_OBSERVATION_TIME_KEY)
        .agg(
            coalesce(F.sum(col("sign") * col("later")), lit(0)).alias("messages"),
            F.min(when(is_on_time, col("next_sent"))).alias("first_sent_at"),
        )
    )
    delay_ms = ((col("first_sent_at") - col("at")) * 1000).cast("bigint")
    return salted_join(
        puts, delivery_stats_df, _OBSERVATION_TIME_KEY, ["put_id"]
    ).withColumn("delay_ms", delay_ms)
