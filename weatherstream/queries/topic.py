"""Validation and monitoring queries for the topic log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weatherstream.analytics import operations, sketches
from weatherstream.operators.envelopes import storable_readings
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.sources.dataset import Dataset
from weatherstream.streaming.consumer import REJECTED_MESSAGES


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode storable messages into readings, keeping their topic positions for traceability."""
    return storable_readings(Dataset(spark, data_dir).messages().drop("msg_key"))


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that a strict consumer would fail on, with the reason."""
    quarantine = create_sandbox(spark, "topic-check").quarantine(REJECTED_MESSAGES)
    invalid_messages = operations.find_invalid_messages(
        Dataset(spark, data_dir).messages()
    )
    quarantine.replace(invalid_messages.withColumn("load_id", lit("check")))
    return operations.flag_first_invalid_messages(quarantine.read(spark)).select(
        "partition_no", "offset_no", "reason", "first_in_partition", "msg_value"
    )


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's fields and JSON types to detect those that the consumer drops."""
    return operations.schema_drift(Dataset(spark, data_dir).messages())


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and lag per partition and hour."""
    return operations.lag_report(Dataset(spark, data_dir).messages())


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily observation counts across the landing area, topic and readings table."""
    dataset = Dataset(spark, data_dir)
    return operations.reconcile_stages(
        dataset.puts(), dataset.messages(), dataset.readings()
    )


def approx_hot_topic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of the topic's messages, using constant memory."""
    return sketches.hot_keys(Dataset(spark, data_dir).messages())


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the readings and use it to flag probable duplicate messages."""
    dataset = Dataset(spark, data_dir)
    bloom_table = create_sandbox(spark, "replay-screen").table(
        sketches.STORED_OBSERVATIONS
    )
    bloom_table.replace(sketches.build_observation_bloom_filter(dataset.readings()))
    return sketches.flag_possible_duplicates(
        dataset.messages(), bloom_table.read(spark)
    )
