"""Topic implementations backed by Kafka or by a directory of Parquet files.

Both return messages with `partition_no`, `offset_no`, `sent_at` (UTC), `msg_key` and `msg_value`,
and both accept records with a binary `key` and `value`.
"""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from weatherstream.functions.clock import HOUR, utc_now, timestamp_ntz_literal
from weatherstream.schemas import MESSAGE_COLUMNS, ddl
from weatherstream.sources import files

# Number of ids that `monotonically_increasing_id` reserves for each task.
_ROW_IDS_PER_TASK = 1 << 33
# A file becomes visible when its job commits, which can be this long after it was written.
_MAX_WRITE_DURATION = HOUR


class Topic(Protocol):
    """An append-only log of keyed messages."""

    def publish(self, records: DataFrame) -> None:
        """Append `records`, raising if the write fails."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""

    def watch_ends(self, spark: SparkSession) -> Callable[[], dict[int, int]]:
        """Return a function that cheaply polls the last offset of each partition."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath."""

    servers: str
    name: str
    consumer_group: str
    messages_per_batch: int = 10_000_000
    messages_per_task: int = 100_000

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source.

        Each query gets its own consumer group, prefixed with the configured name, because queries
        in the same group compete for partitions. Large partitions are read by several tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.consumer_group,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def publish(self, records: DataFrame) -> None:
        """Publish `records` with at-least-once delivery."""
        writer = records.select("key", "value").write.format("kafka")
        writer.options(**self.writer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream retained and new messages in micro-batches of bounded size."""
        reader = spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def watch_ends(self, spark: SparkSession) -> Callable[[], dict[int, int]]:
        """Return a function that polls the brokers for last offsets without fetching messages."""
        kafka = spark._jvm.org.apache.kafka

        def get_last_offsets() -> dict[int, int]:
            deserializer = kafka.common.serialization.ByteArrayDeserializer()
            config = {"bootstrap.servers": self.servers}
            with closing(
                kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
            ) as consumer:
                partition_ids = [
                    info.partition() for info in consumer.partitionsFor(self.name)
                ]
                partitions = [
                    kafka.common.TopicPartition(self.name, i) for i in partition_ids
                ]
                start_offsets = consumer.beginningOffsets(partitions)
                end_offsets = consumer.endOffsets(partitions)
                return {
                    p.partition(): end_offsets[p] - 1
                    for p in partitions
                    if end_offsets[p] > start_offsets[p]
                }

        return get_last_offsets


def from_kafka(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        _to_utc_timestamp_ntz(col("timestamp")).alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, for deployments without a broker and for recorded topics."""

    location: str
    partitions: int = 12

    def publish(self, records: DataFrame) -> None:
        """Append `records` with offsets higher than all existing ones.

        Offsets are reserved in a sidecar file, which avoids scanning existing messages.
        `records` is evaluated twice, so it should be persisted or materialised.
        """
        spark = records.sparkSession
        # Interleave offsets across tasks to keep them unique and close together without a sort.
        num_tasks = max(1, records.rdd.getNumPartitions())
        row_in_task = monotonically_increasing_id() % _ROW_IDS_PER_TASK
        relative_offset = row_in_task * num_tasks + spark_partition_id()
        indexed_df = records.coalesce(num_tasks).withColumn("place", relative_offset)
        next_offset = self._next_offset(spark)
        num_offsets = indexed_df.agg(F.max("place") + 1).first()[0]
        files.write_text(
            spark, self._offset_note, str(next_offset + (num_offsets or 0))
        )
        self._write(
            indexed_df.select(
                pmod(F.hash("key"), lit(self.partitions)).alias("partition_no"),
                (col("place") + next_offset).alias("offset_no"),
                timestamp_ntz_literal(utc_now()).alias("sent_at"),
                col("key").alias("msg_key"),
                col("value").alias("msg_value"),
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. to mirror a topic."""
        files.write_text(messages.sparkSession, self._offset_note, "")
        self._write(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(ddl(MESSAGE_COLUMNS)).parquet(self.location)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages, oldest file first."""
        return files.stream_parquet(spark, self.location, ddl(MESSAGE_COLUMNS))

    def watch_ends(self, spark: SparkSession) -> Callable[[], dict[int, int]]:
        """Return a last-offset poller that scans all files once, then only recent ones."""
        last_offsets: dict[int, int] = {}
        latest_mtime, modified_at = 0, col("_metadata.file_modification_time")

        def get_last_offsets() -> dict[int, int]:
            nonlocal latest_mtime
            cutoff = timestamp_seconds(lit(latest_mtime - _MAX_WRITE_DURATION))
            by_partition = (
                self.read(spark).filter(modified_at >= cutoff).groupBy("partition_no")
            )
            rows = by_partition.agg(
                F.max("offset_no"), unix_seconds(F.max(modified_at))
            ).collect()
            for partition, offset, mtime in rows:
                last_offsets[partition] = max(
                    offset, last_offsets.get(partition, offset)
                )
                latest_mtime = max(latest_mtime, mtime)
            return dict(last_offsets)

        return get_last_offsets

    @property
    def _offset_note(self) -> str:
        return f"{self.location}/_next_offset"

    def _next_offset(self, spark: SparkSession) -> int:
        """Read the next offset from the sidecar file if `publish` wrote last, else from the data."""
        if saved_offset := files.read_text(spark, self._offset_note):
            return int(saved_offset)
        if not files.exists(spark, self.location):
            return 0
        return self.read(spark).agg(F.max("offset_no") + 1).first()[0] or 0

    def _write(self, messages: DataFrame) -> None:
        messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(self.location)


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return timestamp_ntz_literal("1970-01-01") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)
