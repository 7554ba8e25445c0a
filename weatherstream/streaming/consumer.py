"""Consumers that write the topic's readings to files (optionally deduplicated) or a database."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from weatherstream.errors import raise_on_rejects
from weatherstream.operators.dedupe import keep_first
from weatherstream.operators.envelopes import decode, is_observation, is_storable
from weatherstream.operators.joins import drop_existing_keys
from weatherstream.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_POSITION,
    OBSERVATION_KEY,
    READING_COLUMNS,
    SENDING_ORDER,
)
from weatherstream.scratch import cached
from weatherstream.sources.database import ReadingsDatabase
from weatherstream.sources.tables import BY_LOAD, TableSpec, Table
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start

REJECTED_MESSAGES = TableSpec(
    "rejected_messages", {**MESSAGE_COLUMNS, "reason": "string"}, [BY_LOAD]
)


@dataclass(frozen=True)
class Consumer:
    """Decodes a stream of `messages`. Null values are skipped.

    Malformed and over-length messages go to `quarantine` with their position and raw bytes. In
    `strict` mode, the first one fails the query instead, before its batch writes anything.
    """

    messages: DataFrame
    quarantine: Table
    progress: CheckpointConfig
    strict: bool = False

    def append_to(self, table: Table) -> StreamingQuery:
        """Append one row per message to a `READINGS` table, exactly once across restarts."""
        table.create(self.messages.sparkSession)
        return self._start(lambda batch, df: batch.append_once(df, table))

    def append_to_database(self, database: ReadingsDatabase) -> StreamingQuery:
        """Insert one row per message, at least once: a crash may produce duplicates."""
        database.create(self.messages.sparkSession)
        return self._start(lambda _, df: database.append(df))

    def append_new_to(
        self, table: Table, remember: timedelta | None = None
    ) -> StreamingQuery:
        """Append only the first message for each city and local time to a `READINGS` table.

        Each batch is deduplicated against the table, reading only the keys of the affected days.
        If set, `remember` limits the lookback, measured from the batch's earliest `sent_at`.
        """

        def write_batch(batch: MicroBatch, df: DataFrame) -> None:
            observations_df = df.filter(is_observation())
            with cached(
                keep_first(observations_df, OBSERVATION_KEY, SENDING_ORDER)
            ) as deduped_df:
                existing_df = table.read_around(deduped_df).filter(
                    col("load_id") != batch.load_id
                )
                if remember is not None:
                    min_sent_at = df.agg(F.min("sent_at")).scalar()
                    existing_df = existing_df.filter(
                        col("sent_at") >= min_sent_at - lit(remember)
                    )
                batch.append_once(
                    drop_existing_keys(deduped_df, existing_df, OBSERVATION_KEY), table
                )

        table.create(self.messages.sparkSession)
        return self._start(write_batch)

    def _start(
        self, write_batch: Callable[[MicroBatch, DataFrame], None]
    ) -> StreamingQuery:
        is_rejected = col("reason").isNotNull()

        def process_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as batch_df:
                if self.strict:
                    raise_on_rejects(
                        batch_df.filter(is_rejected),
                        "bad message",
                        [*SENDING_ORDER, "reason"],
                    )
                batch.append_once(batch_df.filter(is_rejected), self.quarantine)
                valid_df = batch_df.filter(is_storable())
                write_batch(batch, valid_df.select(*READING_COLUMNS, *MESSAGE_POSITION))

        decoded_df = decode(self.messages).withColumn(
            "msg_value", when(is_rejected, col("msg_value"))
        )
        return start(decoded_df, process_batch, self.progress)
