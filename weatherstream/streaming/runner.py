"""Shared streaming utilities: checkpointing, micro-batch execution and cross-batch state."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from weatherstream.plans.merging import IncrementId
from weatherstream.schemas import ddl
from weatherstream.sources.tables import TableSpec, Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckpointConfig:
    """Checkpoint location and trigger interval for a streaming job.

    A job resumes from `checkpoint`, or starts at the earliest offset if the directory is new.
    With `trigger_seconds=None` it processes all available data and stops.
    """

    checkpoint: str
    trigger_seconds: int | None = 10


# Starts a streaming query that updates one table from a stream of messages.
TopicJob = Callable[[DataFrame, Table, CheckpointConfig], StreamingQuery]


@dataclass(frozen=True)
class MicroBatch:
    """The rows and metadata of one trigger. After a failure, the same batch is replayed."""

    rows: DataFrame
    number: int
    # Stable for the lifetime of the checkpoint; a new checkpoint gets a new query ID.
    query_id: str
    checkpoint: str

    @property
    def load_id(self) -> str:
        """This batch's partition value in a table partitioned by load ID."""
        return f"{self.query_id}-{self.number}"

    @property
    def increment_id(self) -> IncrementId:
        """This batch's idempotency key in a table of running totals."""
        return IncrementId(self.query_id, self.number)

    @property
    def spark(self) -> SparkSession:
        """The Spark session in which the batch runs."""
        return self.rows.sparkSession

    def append_once(self, df: DataFrame, table: Table) -> None:
        """Write `df` to this batch's load ID partition, overwriting any earlier attempt."""
        table.replace(df.withColumn("load_id", lit(self.load_id)))

    def carried_over(self, state_spec: TableSpec) -> DataFrame:
        """Load the state that the previous batch saved with `carry_over`."""
        if self.number == 0:
            return state_spec.no_rows(self.spark)
        previous_path = self._slot(state_spec, self.number - 1)
        return self.spark.read.schema(ddl(state_spec.columns)).parquet(previous_path)

    def carry_over(self, df: DataFrame, state_spec: TableSpec) -> DataFrame:
        """Save `df` as state for the next batch and return the saved rows.

        Batches alternate between two directories, so a retry finds its input state intact.
        Using a table instead of per-key state lets a job aggregate a hot key in parallel.
        """
        table = state_spec.at(self._slot(state_spec, self.number))
        table.replace(df)
        return table.read(self.spark)

    def _slot(self, state_spec: TableSpec, batch_id: int) -> str:
        return f"{self.checkpoint}/carried/{state_spec.name}/{batch_id % 2}"


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    progress: CheckpointConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch. Errors stop the query and propagate to callers."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        batch_handler(MicroBatch(batch_df, batch_id, query_id, progress.checkpoint))
        elapsed_seconds = time.monotonic() - start_time
        _log.info(
            "batch %d of %s took %.1f s", batch_id, progress.checkpoint, elapsed_seconds
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    if progress.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{progress.trigger_seconds} seconds")
    return writer.option("checkpointLocation", progress.checkpoint).start()
