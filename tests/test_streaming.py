"""Test that streaming jobs match the SQL reference across batch splits, restarts and replays."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    make_arrow_table,
    at,
    make_envelope,
    make_message,
    make_reading,
)
from tests.comparison import (
    assert_matches_sql,
    assert_results_equal,
    list_parquet_files,
    to_sorted_tuples,
)
from tests.effort import with_read_counter
from weatherstream.plans.hourly_rollup import HOURLY_ROLLUP, add_messages
from weatherstream.plans.readings import KEYED_READINGS, merge_messages
from weatherstream.schemas import MESSAGE_COLUMNS, PUT_COLUMNS, SENDING_ORDER, ddl
from weatherstream.sources import files
from weatherstream.sources.database import in_process_database
from weatherstream.sources.dataset import Dataset
from weatherstream.streaming import (
    alerts,
    closed_hours,
    delivery,
    live_panels,
    merges,
    rain_events,
    runner,
)
from weatherstream.streaming.runner import CheckpointConfig

NUM_MICRO_BATCHES = 3


class StreamingHarness:
    """Wraps a deployment so tests can publish to its topic and run streaming jobs."""

    def __init__(self, spark, site):
        self.site = site
        self.progress = site.progress("job")
        self.messages = site.topic.stream(spark)
        self.consumer = site.consumer(self.messages, self.progress)

    def send(self, *messages):
        add_file(self.site.topic.location, make_arrow_table(MESSAGE_COLUMNS, messages))

    def run_with_mishaps(self, batches, start_query):
        """Restart the query for each batch, and replay the second as if its commit had failed."""
        for batch_number, batch in enumerate(batches, start=1):
            add_file(self.site.topic.location, batch)
            start_query().awaitTermination()
            if batch_number == 2:
                self._forget_last_commits()
                start_query().awaitTermination()

    def _forget_last_commits(self):
        for commits_dir in Path(self.progress.checkpoint).rglob("commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def add_file(directory, rows):
    staging_path = Path(directory, "_incoming")
    pq.write_table(rows, staging_path)
    staging_path.rename(f"{directory}/{len(list(Path(directory).iterdir()))}.parquet")


def in_order(rows, order=SENDING_ORDER, cuts=(0.3, 0.6)):
    sorted_rows = rows.sort_by([(name, "ascending") for name in order])
    boundaries = [0, *[int(fraction * len(rows)) for fraction in cuts], len(rows)]
    return [sorted_rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def by_offset(rows):
    return in_order(rows, ["offset_no"])


def out_of_order(rows):
    return [
        rows.take(pa.array(range(n, len(rows), NUM_MICRO_BATCHES)))
        for n in range(NUM_MICRO_BATCHES)
    ]


@pytest.fixture
def rig(spark, site):
    return StreamingHarness(spark, site)


@pytest.fixture(scope="module")
def log(awkward_dir):
    return pq.read_table(awkward_dir / "topic_messages.parquet")


TOPIC_JOBS = {
    "temp_rain_per_hour": (
        live_panels.hourly_chart,
        live_panels.HOURLY_CHART,
        out_of_order,
    ),
    "sliding_gauge": (
        live_panels.sliding_gauge,
        live_panels.SLIDING_GAUGE,
        out_of_order,
    ),
    "conditions_last_day": (
        live_panels.conditions_pie,
        live_panels.CONDITIONS_PIE,
        in_order,
    ),
    "latest_per_city": (
        live_panels.current_weather,
        live_panels.CURRENT_WEATHER,
        out_of_order,
    ),
    "rain_sessions": (rain_events.track_events, rain_events.RAIN_EVENTS, out_of_order),
    "silent_cities": (alerts.silent_keys, alerts.SILENCES, in_order),
    "band_changes": (alerts.band_changes, alerts.BAND_CHANGES, by_offset),
}


@pytest.mark.parametrize("name", TOPIC_JOBS)
def test_streaming_tables_match_sql_reference(spark, site, rig, log, awkward_dir, name):
    job, layout, split_batches = TOPIC_JOBS[name]
    table = site.table(layout)
    rig.run_with_mishaps(
        split_batches(log), lambda: job(rig.messages, table, rig.progress)
    )
    result = table.read(spark)
    if layout is live_panels.CURRENT_WEATHER:
        result = live_panels.latest_per_city(result).drop("sent_at")
    if layout is rain_events.RAIN_EVENTS:
        result = rain_events.filter_unabsorbed_events(result)
    assert_matches_sql(result, f"stream_{name}", awkward_dir)


@pytest.mark.parametrize(
    ("job", "layout", "merge_at_once"),
    [
        (
            merges.hourly_rollup,
            HOURLY_ROLLUP,
            partial(add_messages, increment_id=("all", 0)),
        ),
        (merges.keyed_readings, KEYED_READINGS, merge_messages),
    ],
)
def test_incremental_merge_matches_batch_merge(
    spark, site, rig, log, tmp_path, job, layout, merge_at_once
):
    table = site.table(layout)
    expected = layout.under(str(tmp_path))
    rig.run_with_mishaps(in_order(log), lambda: job(rig.messages, table, rig.progress))
    merge_at_once(site.topic.read(spark), expected)
    assert_results_equal(
        table.read(spark).drop("increments"), expected.read(spark).drop("increments")
    )


def test_current_weather_batch_compacts_only_scheduled_bucket(spark, site, monkeypatch):
    monkeypatch.setattr(live_panels, "BATCHES_PER_COMPACTION", 3)
    rig = StreamingHarness(spark, site)
    table = site.table(live_panels.CURRENT_WEATHER)
    file_snapshots = []
    for minutes in range(3):
        rig.send(
            *[
                make_message(n, at(minutes), make_reading(f"C{n}", at(minutes)))
                for n in range(80)
            ]
        )
        live_panels.current_weather(
            rig.messages, table, rig.progress
        ).awaitTermination()
        file_snapshots.append(list_parquet_files(table.location))
    assert file_snapshots[0] < file_snapshots[1]
    assert {file.parent.name for file in file_snapshots[1] - file_snapshots[2]} == {
        "bucket=1"
    }
    latest = live_panels.latest_per_city(table.read(spark))
    assert to_sorted_tuples(latest.select("utc_time")) == [(at(2),)] * 80


@pytest.fixture
def backlog_by_partition(site, data_root, monkeypatch):
    """Write a recorded topic so that each batch reads a different set of partitions in full."""
    monkeypatch.setattr(files, "BATCH_BYTES_PER_CORE", 1)
    messages = pq.read_table(data_root / "sf0.01/topic_messages.parquet").sort_by(
        "sent_at"
    )
    Path(site.topic.location).mkdir(parents=True)
    for group in range(4):
        in_group = pc.equal(pc.bit_wise_and(messages["partition_no"], 3), group)
        add_file(site.topic.location, messages.filter(in_group))
    return data_root / "sf0.01"


def test_message_for_closed_hour_is_routed_to_late_table(spark, site, rig):
    closed_table = site.table(closed_hours.CLOSED_HOURS)
    late_table = site.table(closed_hours.LATE_MESSAGES)
    first_batch = [
        make_message(0, at(1), make_reading("A", NOON)),
        make_message(1, at(180), make_reading("A", at(180))),
    ]
    for batch in (
        first_batch,
        [make_message(0, at(16), make_reading("B", at(15)), partition_no=1)],
    ):
        rig.send(*batch)
        closed_hours.close_hours(
            rig.messages, closed_table, late_table, rig.progress
        ).awaitTermination()
    assert to_sorted_tuples(closed_table.read(spark)) == [("A", NOON, 1, 10, None)]
    assert to_sorted_tuples(late_table.read(spark).select("city", "utc_time")) == [
        ("B", at(15))
    ]


def test_late_message_retracts_false_silence_alert(spark, site, rig):
    table = site.table(alerts.SILENCES)
    for city, minutes, expected in (
        ("A", 0, []),
        ("B", 70, [(b"A", NOON, None)]),
        ("A", 30, []),
    ):
        rig.send(
            make_message(
                minutes, at(minutes), make_reading(city, NOON), partition_no=ord(city)
            )
        )
        alerts.silent_keys(rig.messages, table, rig.progress).awaitTermination()
        assert to_sorted_tuples(table.read(spark)) == expected


def test_message_replay_preserves_order_across_batches(spark, site, data_root):
    dataset = Dataset(spark, data_root / "sf0.01")
    batches = []
    topic = dataset.message_replay()

    def record_batch(batch):
        batches.append(to_sorted_tuples(batch.rows.select(*SENDING_ORDER)))

    while topic.release():
        runner.start(
            topic.stream, record_batch, site.progress("job")
        ).awaitTermination()
    assert len(batches) >= 3
    assert sum(batches, []) == to_sorted_tuples(
        dataset.messages().select(*SENDING_ORDER)
    )


@pytest.fixture
def deliver(spark, site, rig):
    """Provide a function that processes one batch and returns all deliveries so far.

    The function takes synthetic puts as (id, minute, city) tuples, and a list of messages.
    """
    puts_dir = site.settings.path("puts")
    table = site.table(delivery.DELIVERIES)
    puts_stream = files.stream_parquet(spark, puts_dir, ddl(PUT_COLUMNS))

    def run_batch(puts, messages):
        put_rows = [
            {
                "put_id": put_id,
                "put_at": at(minute),
                "body_text": make_envelope(make_reading(city, NOON)),
            }
            for put_id, minute, city in puts
        ]
        add_file(puts_dir, make_arrow_table(PUT_COLUMNS, put_rows))
        rig.send(*messages)
        delivery.track_deliveries(
            puts_stream, rig.messages, table, rig.progress
        ).awaitTermination()
        return to_sorted_tuples(
            table.read(spark).select("put_id", "messages", "delay_ms")
        )

    return run_batch


def test_pending_puts_and_messages_are_read_once_per_batch(deliver, monkeypatch):
    original_carried_over = runner.MicroBatch.carried_over
    read_counters = {}

    def carried_over_spy(batch, state):
        state_df, read_counters[state.name] = with_read_counter(
            original_carried_over(batch, state)
        )
        return state_df

    deliver([(1, 0, "A")], [make_message(0, at(1), make_reading("A", NOON))])
    monkeypatch.setattr(runner.MicroBatch, "carried_over", carried_over_spy)
    assert deliver([], [make_message(1, at(2), make_reading("A", NOON))]) == [
        (1, 2, 60_000)
    ]
    assert read_counters["waiting"]() == 2


def test_deliveries_handle_null_cities_duplicate_ids_and_early_messages(deliver):
    send_events = [
        (-1, "A"),
        (0, "A"),
        (5, None),
        (15, "A"),
        (15, "A"),
        (16, "A"),
        (40, "B"),
    ]
    messages = [
        make_message(n, at(minute), make_reading(city, NOON))
        for n, (minute, city) in enumerate(send_events)
    ]
    assert deliver([], messages) == []
    assert deliver([(1, 0, "A"), (1, 0, "A"), (2, 0, None)], []) == [(1, 3, 0)] * 2
    deliveries = deliver([(3, 30, "B"), (4, 30, "C")], [])
    assert deliveries == [(1, 3, 0), (1, 3, 0), (3, 1, 600_000), (4, 0, None)]


def test_backlog_is_processed_in_bounded_batches(spark, site, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_CORE", 1)
    rig = StreamingHarness(spark, site)
    for offset in range(3):
        rig.send(make_message(offset, NOON, make_reading("A", NOON)))
    rig.consumer.append_to(site.readings).awaitTermination()
    assert site.readings.read(spark).select("load_id").distinct().count() == 3


def test_running_consumer_processes_new_messages(spark, site, rig):
    checkpoint_config = CheckpointConfig(rig.progress.checkpoint, trigger_seconds=1)
    query = site.consumer(rig.messages, checkpoint_config).append_to(site.readings)
    try:
        for offset in (1, 2):
            rig.send(make_message(offset, NOON, make_reading("A", NOON)))
            query.processAllAvailable()
            assert site.readings.read(spark).count() == offset
    finally:
        query.stop()


def test_strict_consumer_fails_on_first_malformed_message(spark, strict_site):
    rig = StreamingHarness(spark, strict_site)
    # The two malformed payloads are synthetic.
    rig.send(
        make_message(1, NOON, make_reading("A", NOON)),
        make_message(2, NOON, b"{"),
        make_message(3, NOON, b""),
    )
    with pytest.raises(
        StreamingQueryException, match="offset_no=2, reason=not_json_object"
    ):
        rig.consumer.append_to(strict_site.readings).awaitTermination()
    assert strict_site.readings.read(spark).isEmpty()


def test_database_consumer_resumes_from_checkpoint(spark, rig):
    with in_process_database(spark) as database:
        for offset, city in enumerate("AB"):
            rig.send(make_message(offset, NOON, make_reading(city, NOON)))
            rig.consumer.append_to_database(database).awaitTermination()
        assert to_sorted_tuples(database.read(spark).select("city")) == [("A",), ("B",)]


def test_deduplication_state_expires_after_ttl(spark, site, rig):
    for minutes in (0, 60, 61):
        rig.send(make_message(minutes, at(minutes), make_reading("A", NOON)))
        rig.consumer.append_new_to(
            site.readings, remember=timedelta(hours=1)
        ).awaitTermination()
    assert to_sorted_tuples(site.readings.read(spark).select("offset_no")) == [
        (0,),
        (61,),
    ]


def test_silence_alert_opens_after_timeout_and_closes_on_next_message(spark, site, rig):
    table = site.table(alerts.SILENCES)
    steps = [
        ([("A", 0), ("B", 0), ("B", 60)], []),
        ([("B", 61)], [(b"A", NOON, None)]),
        ([("A", 90)], [(b"A", NOON, at(90))]),
    ]
    for batch, expected in steps:
        rig.send(
            *[
                make_message(0, at(minutes), make_reading(city, NOON))
                for city, minutes in batch
            ]
        )
        alerts.silent_keys(rig.messages, table, rig.progress).awaitTermination()
        assert to_sorted_tuples(table.read(spark)) == expected


def test_late_reading_merges_two_rain_events_across_midnight(spark, site, rig):
    table = site.table(rain_events.RAIN_EVENTS)
    for rain_minutes in ([690, 750], [720]):
        rig.send(
            *[
                make_message(n, at(n), make_reading("A", at(n), precipitation=1))
                for n in rain_minutes
            ]
        )
        rain_events.track_events(rig.messages, table, rig.progress).awaitTermination()
    assert to_sorted_tuples(
        rain_events.filter_unabsorbed_events(table.read(spark))
    ) == [("A", at(690), at(750), 3, 3, 1)]
