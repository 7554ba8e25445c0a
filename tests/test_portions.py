"""Tests that large tables are sorted and grouped in small partitions, even with a hot key."""

import pytest
from pyspark.sql.functions import (
    count_distinct,
    input_file_name,
    spark_partition_id,
    xxhash64,
)

from tests.builders import (
    NOON,
    at,
    make_dataframe,
    make_message,
    make_reading,
    readings,
)
from tests.comparison import to_sorted_tuples
from tests.effort import with_read_counter
from weatherstream.analytics import observations, timelines
from weatherstream.operators import joins, portions
from weatherstream.plans import readings as upkeep
from weatherstream.schemas import MESSAGE_COLUMNS, OBSERVATION_KEY
from weatherstream.sources.landing import OBJECT_COLUMNS, get_current_objects

OBSERVATIONS, COPIES = 2000, 1000


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch, limit_broadcasts):
    """Disable broadcasts and size tasks so that all cores together process 128 KB at a time."""
    limit_broadcasts(-1)
    monkeypatch.setattr(
        portions, "BYTES_PER_TASK", 2**17 // spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def stored(spark):
    """Return synthetic readings in a single partition; a third share one observation key."""
    rows = [
        make_reading(
            f"City {n % 200}",
            at(15 * (n // 200)),
            pressure_msl=1000.0,
            wind_speed_10m=5.0,
        )
        for n in range(OBSERVATIONS)
    ]
    duplicates = [make_reading("Hot", NOON, float(n)) for n in range(COPIES)]
    return readings(spark, rows + duplicates).coalesce(1).checkpoint()


def get_max_partition_fraction(df, partition_col):
    counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def test_import_spreads_rows_across_files(spark, site, stored):
    upkeep.import_readings(stored, site.readings)
    written_df = site.readings.read(spark)
    assert written_df.count() == OBSERVATIONS + COPIES
    assert get_max_partition_fraction(written_df, input_file_name()) < 0.2


def test_get_current_objects_uses_small_partitions(spark):
    puts = [
        (f"key {min(n, OBSERVATIONS)}", n, f"made-up body {n}") for n in range(3000)
    ]
    current_df = get_current_objects(make_dataframe(spark, OBJECT_COLUMNS, puts))
    assert set(to_sorted_tuples(current_df)) == {*puts[:OBSERVATIONS], puts[-1]}
    assert get_max_partition_fraction(current_df, spark_partition_id()) < 0.3


def test_drop_existing_keys_uses_small_partitions(spark, stored):
    incoming_df = readings(
        spark, [make_reading(f"City {n}", NOON) for n in range(1000)]
    )
    new_df = joins.drop_existing_keys(incoming_df, stored, OBSERVATION_KEY)
    assert sorted(row.id for row in new_df.collect()) == list(range(201, 1001))
    assert get_max_partition_fraction(new_df, spark_partition_id()) < 0.2


def test_deduplication_uses_small_partitions(stored):
    deduplicated_df = upkeep.without_repeats(stored)
    expected = [
        *[(n + 1, 1) for n in range(OBSERVATIONS)],
        (OBSERVATIONS + COPIES, COPIES),
    ]
    assert sorted(to_sorted_tuples(deduplicated_df.select("id", "copies"))) == expected
    assert get_max_partition_fraction(deduplicated_df, spark_partition_id()) < 0.2


def test_salting_distributes_hot_key_across_tasks(stored):
    def count_tasks_per_key(df):
        with_task_df = df.withColumn("task", spark_partition_id())
        return with_task_df.groupBy("city").agg(count_distinct("task"))

    task_counts = dict(
        to_sorted_tuples(
            portions.aggregate_with_salting(
                stored, 10, ["city"], count_tasks_per_key, ["id"]
            )
        )
    )
    assert task_counts.pop("Hot") == 10
    assert set(task_counts.values()) == {1}


def test_build_keyed_table_spreads_rows_across_files(spark, site, stored):
    keyed_table = site.table(upkeep.KEYED_READINGS)
    upkeep.build_keyed_table(stored, keyed_table)
    written_df = keyed_table.read(spark)
    assert written_df.count() == OBSERVATIONS + 1
    assert written_df.filter("city = 'Hot'").first().temperature_2m == COPIES - 1
    assert get_max_partition_fraction(written_df, input_file_name()) < 0.2


def test_size_and_hot_keys_are_estimated_in_one_scan(site, stored):
    instrumented_df, get_read_count = with_read_counter(stored.filter("city != 'Hot'"))
    upkeep.build_keyed_table(instrumented_df, site.table(upkeep.KEYED_READINGS))
    # The other two scans determine the time range boundaries and populate the partitions.
    assert get_read_count() == 3 * OBSERVATIONS


def test_combined_estimate_returns_task_count_and_hot_key(stored):
    hot_key_hash = (
        stored.filter("city = 'Hot'").select(xxhash64(*OBSERVATION_KEY)).first()[0]
    )
    estimate = portions.estimate_tasks_and_hot_keys(stored, OBSERVATION_KEY)
    assert estimate == (portions.estimate_task_count(stored), [hot_key_hash])
    assert portions.estimate_tasks_and_hot_keys(stored.limit(0), OBSERVATION_KEY) == (
        None,
        [],
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        ([make_reading(None, NOON), make_reading("A", None)], []),
        (
            [make_reading("A", NOON, None, id=7), make_reading(None, NOON, id=7)],
            [("A", None, "kept")],
        ),
    ],
)
def test_keyed_table_excludes_null_keys_and_duplicates(spark, site, rows, kept):
    keyed_table = site.table(upkeep.KEYED_READINGS)
    upkeep.build_keyed_table(readings(spark, rows * COPIES), keyed_table)
    messages = [
        make_message(1, NOON, None),
        make_message(2, NOON, make_reading(None, NOON)),
    ]
    report_df = upkeep.merge_messages(
        make_dataframe(spark, MESSAGE_COLUMNS, messages), keyed_table
    )
    assert (
        to_sorted_tuples(report_df.select("city", "temperature_2m", "action")) == kept
    )


def test_merge_messages_uses_small_partitions(spark, site, stored):
    keyed_table = site.table(upkeep.KEYED_READINGS)
    upkeep.build_keyed_table(stored, keyed_table)
    messages = [
        make_message(n, NOON, make_reading(name, NOON, -1.0))
        for n, name in enumerate(["Hot", "New"])
    ]
    report_df = upkeep.merge_messages(
        make_dataframe(spark, MESSAGE_COLUMNS, messages), keyed_table
    )
    action_counts = dict(to_sorted_tuples(report_df.groupBy("action").count()))
    assert action_counts == {"inserted": 1, "kept": OBSERVATIONS, "updated": 1}
    assert len(report_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism


def test_time_series_deduplication_uses_small_partitions(stored):
    series_df = observations.deduplicate_by_utc_time(stored, "temperature_2m")
    assert series_df.filter("city = 'Hot'").first().temperature_2m == COPIES - 1
    assert get_max_partition_fraction(series_df, spark_partition_id()) < 0.3


def test_frozen_feed_detection_uses_small_partitions(stored):
    frozen_df = timelines.frozen_feeds(stored)
    assert [row.readings for row in frozen_df.collect()] == [10] * 200
    assert get_max_partition_fraction(frozen_df, spark_partition_id()) < 0.4
