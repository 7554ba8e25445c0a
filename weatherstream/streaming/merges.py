"""Streaming jobs that apply the batch merge logic to each micro-batch of the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weatherstream.plans.hourly_rollup import add_messages
from weatherstream.plans.readings import merge_messages
from weatherstream.sources.tables import Table
from weatherstream.streaming.runner import CheckpointConfig, start


def hourly_rollup(
    messages: DataFrame, rollup: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Incrementally update the hourly rollup per city. Batch retries are idempotent."""
    return start(
        messages,
        lambda batch: add_messages(batch.rows, rollup, batch.increment_id),
        progress,
    )


def keyed_readings(
    messages: DataFrame, keyed: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Upsert readings by city and local time, keeping the most recently sent one."""
    return start(messages, lambda batch: merge_messages(batch.rows, keyed), progress)
