"""Tests for the physical plan properties that determine job cost at scale."""

import re
from types import SimpleNamespace

import pytest

from tests.builders import NOON, make_reading, readings
from weatherstream import scratch
from weatherstream.analytics import city_weather, observations, panels
from weatherstream.operators import joins
from weatherstream.operators.envelopes import is_observation, storable_readings
from weatherstream.plans.readings import import_readings
from weatherstream.sources.dataset import Dataset
from weatherstream.sources.topic import FolderTopic


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_gauge_query_prunes_partitions_and_columns(spark, site, plan_of):
    import_readings(readings(spark, [make_reading("A", NOON)]), site.readings)
    plan = plan_of(panels.avg_temp_last_hour(site.readings.read(spark), NOON))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-10-26", plan)
    assert "GreaterThan(event_time,2025-10-26T11:00)" in plan
    assert "ReadSchema: struct<event_time:timestamp_ntz,temperature_2m:double>" in plan


def test_decoding_parses_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan_of
):
    messages_df = FolderTopic(str(awkward_dir / "topic_messages.parquet")).read(spark)
    plan = plan_of(storable_readings(messages_df).filter(is_observation()))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_deduplication_uses_partial_aggregation_without_sort(data, plan_of):
    plan = plan_of(
        observations.deduplicate_by_utc_time(data.readings(), "temperature_2m")
    )
    assert "partial_max_by" in plan and "Sort" not in plan


def test_rank_limit_is_applied_before_shuffle(data, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        city_weather.daily_extremes(data.readings())
    )


def test_lookup_is_broadcast_only_within_threshold(data, plan_of, limit_broadcasts):
    size_bytes = joins.estimate_size_bytes(data.cities())
    for threshold, strategy in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        limit_broadcasts(threshold)
        joined_df = joins.lookup_join(data.readings(), data.cities(), ["city"], ["id"])
        assert strategy in plan_of(joined_df)


def test_intermediate_results_are_checkpointed_to_shared_directory(spark, data):
    lineage = scratch.materialise(data.cities()).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert scratch.shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
