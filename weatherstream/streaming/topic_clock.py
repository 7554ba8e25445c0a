"""Track the topic clock: the send-time watermark up to which a job has consumed every message.

A backlog is split into batches regardless of send time, so one partition can be consumed hours
ahead of another. Using the maximum time seen would then flag unread messages as overdue.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherstream.functions.clock import timestamp_ntz_literal
from weatherstream.schemas import MESSAGE_POSITION
from weatherstream.sources.tables import TableSpec
from weatherstream.streaming.runner import MicroBatch

# Returns the offset of the latest message in each partition at call time.
EndOffsetsProvider = Callable[[], Mapping[int, int]]

MIN_TIMESTAMP = datetime(1, 1, 2)

# One row per partition, holding its last consumed position.
_POSITIONS_STATE = TableSpec(
    "positions", {**MESSAGE_POSITION, "clock": "timestamp_ntz"}, packed=False
)


@dataclass(frozen=True)
class ClockUpdate:
    """The topic clock `before` and `after` a batch. It never decreases."""

    before: datetime
    after: datetime


def advance_clock(
    batch: MicroBatch, messages: DataFrame, get_end_offsets: EndOffsetsProvider
) -> ClockUpdate:
    """Advance the topic clock. `messages` must be the full batch, including malformed messages.

    The clock follows the slowest partition with unread messages, using `MIN_TIMESTAMP` for one
    that has not been read yet. A fully consumed partition never holds the clock back, however
    long it has been idle.
    """
    previous_positions_df = batch.carried_over(_POSITIONS_STATE)
    positions = (
        previous_positions_df.unionByName(
            messages.select(*MESSAGE_POSITION), allowMissingColumns=True
        )
        .groupBy("partition_no")
        .agg(*[F.max(name).alias(name) for name in ("offset_no", "sent_at", "clock")])
        .toArrow()
    )
    position_by_partition = {row["partition_no"]: row for row in positions.to_pylist()}
    initial_position = {"offset_no": -1, "sent_at": MIN_TIMESTAMP}
    lagging_send_times = [
        position_by_partition.get(partition, initial_position)["sent_at"]
        for partition, end_offset in get_end_offsets().items()
        if position_by_partition.get(partition, initial_position)["offset_no"]
        < end_offset
    ]
    max_sent_at = max(
        (row["sent_at"] for row in position_by_partition.values()),
        default=MIN_TIMESTAMP,
    )
    previous_clock = max(
        (row["clock"] or MIN_TIMESTAMP for row in position_by_partition.values()),
        default=MIN_TIMESTAMP,
    )
    new_clock = max(previous_clock, min(lagging_send_times, default=max_sent_at))
    state_df = batch.spark.createDataFrame(positions).withColumn(
        "clock", timestamp_ntz_literal(new_clock)
    )
    batch.carry_over(state_df.coalesce(1), _POSITIONS_STATE)
    return ClockUpdate(previous_clock, new_clock)
