"""Tests for readings table maintenance and the dashboard."""

from pathlib import Path

from tests import builders
from tests.builders import (
    NOON,
    at,
    make_envelope,
    make_dataframe,
    make_message,
    make_reading,
)
from tests.comparison import assert_results_equal, list_parquet_files, to_sorted_tuples
from weatherstream.analytics import panels
from weatherstream.analytics.observations import deduplicate_by_local_time
from weatherstream.plans import archives, dashboard
from weatherstream.plans import readings as upkeep
from weatherstream.schemas import MESSAGE_COLUMNS
from weatherstream.sources.dataset import Dataset
from weatherstream.sources.landing import OBJECT_COLUMNS


def test_every_reading_is_either_clean_or_quarantined(spark, site, awkward_dir):
    readings_df = Dataset(spark, awkward_dir).readings()
    clean_table = site.table(upkeep.CLEAN_READINGS)
    quarantine_table = site.table(upkeep.IMPOSSIBLE_READINGS)
    upkeep.quarantine_out_of_range(readings_df, clean_table, quarantine_table)
    assert_results_equal(
        clean_table.read(spark).union(quarantine_table.read(spark)), readings_df
    )
    assert upkeep.impossible_values(clean_table.read(spark)).isEmpty()


def test_backfill_is_idempotent(spark, site):
    upkeep.import_readings(
        builders.readings(spark, [make_reading("Held", NOON, 1)]), site.readings
    )
    bodies = [
        make_envelope(make_reading("Held", NOON, 2)),
        make_envelope(make_reading("Lost", NOON, 3)),
        "{}",
        "[]",
    ]
    objects_df = make_dataframe(
        spark, OBJECT_COLUMNS, [(str(n), n, body) for n, body in enumerate(bodies)]
    )
    quarantine = site.quarantine(upkeep.UNUSABLE_OBJECTS)
    assert [
        upkeep.backfill(objects_df, site.readings, quarantine).count() for _ in range(2)
    ] == [1, 0]
    assert to_sorted_tuples(site.readings.read(spark).select("temperature_2m")) == [
        (1,),
        (3,),
    ]
    reasons = to_sorted_tuples(quarantine.read(spark).select("reason"))
    assert reasons == [("no_city_or_time",), ("not_json_object",)]


def test_merge_messages_is_idempotent(spark, site):
    keyed_table = site.table(upkeep.KEYED_READINGS)
    upkeep.build_keyed_table(
        builders.readings(spark, [make_reading("A", NOON, 1)]), keyed_table
    )
    messages = [
        make_message(1, NOON, make_reading("A", NOON, None)),
        make_message(2, NOON, make_reading("B", NOON)),
    ]
    for expected_actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        report_df = upkeep.merge_messages(
            make_dataframe(spark, MESSAGE_COLUMNS, messages), keyed_table
        )
        assert to_sorted_tuples(report_df.select("city", "action")) == list(
            zip("AB", expected_actions)
        )
        assert to_sorted_tuples(keyed_table.read(spark).select("temperature_2m")) == [
            (None,),
            (10,),
        ]


def test_compaction_merges_partition_into_one_file_and_preserves_rows(spark, site):
    for load_id in "abc":
        readings_df = builders.readings(
            spark, [make_reading(load_id, NOON), make_reading(load_id, at(1440))]
        )
        upkeep.import_readings(readings_df, site.readings, load_id)
    expected = site.readings.read(spark).drop("load_id").toArrow()
    upkeep.compact_days(spark, site.readings, [NOON.date()])
    assert_results_equal(site.readings.read(spark).drop("load_id"), expected)
    assert len(list_parquet_files(site.readings.location)) == 1 + 3


def test_latest_message_supersedes_earlier_messages_and_backfills(spark):
    versions = [
        make_reading("A", NOON, 1),
        make_reading("A", NOON, 3, partition_no=5, offset_no=1),
        make_reading("A", NOON, 2, partition_no=5, offset_no=0),
    ]
    readings_df = upkeep.with_ids(
        make_dataframe(spark, upkeep.READINGS.columns, versions)
    )
    assert (
        deduplicate_by_local_time(readings_df, "temperature_2m").first().temperature_2m
        == 3
    )


def test_latest_revision_is_kept_when_key_changes_topic_partition(spark):
    versions = [
        make_reading("A", NOON, 1, partition_no=0, offset_no=900, sent_at=at(1)),
        make_reading("A", NOON, 2, partition_no=5, offset_no=3, sent_at=at(30)),
    ]
    readings_df = upkeep.with_ids(
        make_dataframe(spark, upkeep.READINGS.columns, versions)
    )
    assert (
        deduplicate_by_local_time(readings_df, "temperature_2m").first().temperature_2m
        == 2
    )


def test_replayed_rows_with_null_city_are_not_deduplicated(spark):
    message_metadata = {"partition_no": 0, "offset_no": 1, "sent_at": NOON}
    load_ids = ["first", "replay", "compacted", "compacted"]
    replays = [
        make_reading(None, NOON, **message_metadata, load_id=load_id)
        for load_id in load_ids
    ]
    result_df = upkeep.without_repeats(
        upkeep.with_ids(make_dataframe(spark, upkeep.READINGS.columns, replays))
    )
    assert to_sorted_tuples(result_df.select("copies")) == [(1,)] * 4
    assert result_df.select("id").distinct().count() == 3


def test_merge_ignores_late_arriving_older_message(spark, site):
    keyed_table = site.table(upkeep.KEYED_READINGS)
    for minutes, expected_action in ((30, "inserted"), (1, "kept")):
        messages = [
            make_message(100 - minutes, at(minutes), make_reading("A", NOON, minutes))
        ]
        report_df = upkeep.merge_messages(
            make_dataframe(spark, MESSAGE_COLUMNS, messages), keyed_table
        )
        assert to_sorted_tuples(report_df.select("temperature_2m", "action")) == [
            (30, expected_action)
        ]


def test_archive_range_read_prunes_date_partitions(spark, site):
    archive_table = site.table(archives.READINGS_ARCHIVE)
    times = (at(-1), NOON, at(720), None)
    readings_df = builders.readings(spark, [make_reading("A", time) for time in times])
    archives.write_daily_partitions(readings_df, archive_table)
    assert_results_equal(archive_table.read(spark).drop("event_date"), readings_df)
    # Corrupt the next day's files so that the read fails unless their partition is pruned.
    for file in list_parquet_files(
        Path(archive_table.location, "event_date=2025-10-27")
    ):
        file.write_text("ruined")
    assert to_sorted_tuples(
        archives.readings_between(spark, archive_table, NOON, at(720)).select("id")
    ) == [(2,)]


def test_charts_sort_by_time_descending_with_nulls_first(spark):
    readings_df = builders.readings(
        spark, [make_reading("A", time) for time in (at(-720), None, at(720))]
    )
    for chart in (panels.records_per_day, panels.temp_rain_per_hour):
        assert [row[0] for row in chart(readings_df).collect()] == [
            None,
            at(720),
            at(-720),
        ]


def test_window_start_is_exclusive_for_gauge_and_inclusive_for_pie_chart(spark):
    temperatures = {
        at(-1441): 1,
        at(-1440): 2,
        at(-60): 4,
        at(-59): 8,
        at(600): 16,
        None: 32,
    }
    readings_df = builders.readings(
        spark, [make_reading("A", *pair) for pair in temperatures.items()]
    )
    assert to_sorted_tuples(panels.avg_temp_last_hour(readings_df, NOON)) == [(12,)]
    assert to_sorted_tuples(panels.conditions_last_day(readings_df, NOON)) == [
        ("Other", 4)
    ]


def test_dashboard_refresh_overwrites_previous_results(spark, site):
    readings_df = builders.readings(spark, [make_reading("A", NOON)])
    dashboard.refresh(readings_df, site.dashboard, NOON)
    dashboard.refresh(readings_df, site.dashboard, at(3000))
    stacked_df = dashboard.read_stacked(spark, site.dashboard).select(
        "panel", "row_count", "temp"
    )
    assert to_sorted_tuples(stacked_df) == [
        ("area", 1, None),
        ("combo", None, 10),
        ("gauge", None, None),
    ]
