"""Tests for folder-backed and Kafka topics."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import NOON, make_dataframe, make_message
from tests.comparison import list_parquet_files, to_sorted_tuples
from weatherstream.deployment import Deployment
from weatherstream.schemas import MESSAGE_COLUMNS
from weatherstream.settings import Settings
from weatherstream.sources.topic import FolderTopic, from_kafka


def make_records(spark, value):
    return spark.range(50).selectExpr(
        "binary(string(id % 7)) key", f"binary('{value}') value"
    )


def test_publish_assigns_unique_increasing_offsets_and_partitions_by_key(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(make_records(spark, "first"))
    topic.publish(make_records(spark, "second"))
    messages = topic.read(spark).orderBy("offset_no").collect()
    assert [row.msg_value for row in messages] == [b"first"] * 50 + [b"second"] * 50
    assert len({row.offset_no for row in messages}) == 100
    assert len({(row.msg_key, row.partition_no) for row in messages}) == 7


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(make_records(spark, "first"))
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(topic.location)
    }
    # Corrupt the existing files so that any attempt to read one fails the job.
    for file in original_contents:
        file.write_text("ruined")
    topic.publish(make_records(spark, "second"))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert topic.read(spark).select("offset_no").distinct().count() == 100


def test_publish_continues_offsets_after_mirrored_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    get_end_offsets = topic.watch_ends(spark)
    topic.publish(make_records(spark, "first"))
    assert max(get_end_offsets().values()) < 1000
    topic.append(
        make_dataframe(spark, MESSAGE_COLUMNS, [make_message(1000, NOON, b"mirrored")])
    )
    assert get_end_offsets()[0] == 1000
    topic.publish(make_records(spark, "second"))
    assert topic.read(spark).filter("offset_no > 1000").count() == 50


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        FolderTopic(str(tmp_path / "file" / "topic")).publish(
            make_records(spark, "lost")
        )


def test_kafka_options_use_earliest_offsets_and_acks_all():
    topic = Deployment(Settings(kafka_servers="broker.invalid:9092")).topic
    reader_options = topic.reader_options()
    writer_options = topic.writer_options()
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "weather-topic",
        "earliest",
    )
    assert (writer_options["topic"], writer_options["kafka.acks"]) == (
        "weather-topic",
        "all",
    )


def test_kafka_timestamps_convert_to_utc_in_any_session_time_zone(spark):
    kafka_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 3 AS partition, 4L AS offset, "
        "TIMESTAMP '2025-10-26 14:00:00+02:00' AS timestamp"
    )
    assert to_sorted_tuples(from_kafka(kafka_df)) == [(3, 4, NOON, b"\x01", b"\x02")]
