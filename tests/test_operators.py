"""Tests for the skew-resistant operators against brute-force reference results."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, floor, spark_partition_id

from tests.builders import at, make_dataframe
from tests.comparison import assert_results_equal, to_sorted_tuples
from weatherstream.functions.clock import DAY, HOUR
from weatherstream.operators import joins, two_way_fit
from weatherstream.operators.components import with_components
from weatherstream.operators.dedupe import keep_first, keep_last
from weatherstream.operators.running import exact_percentiles, with_row_numbers
from weatherstream.operators.series import TimeRangeWindows, runs


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and some keys are null."""
    rows = [
        (n, 0 if n % 3 == 0 else None if n % 10 == 1 else 1 + n % 500)
        for n in range(3000)
    ]
    return make_dataframe(spark, {"row": "int", "key": "int"}, rows)


@pytest.mark.parametrize(("kind", "old"), [("double", 1.5), ("string", "old")])
def test_deduplication_keeps_entire_row_including_nulls(spark, kind, old):
    columns = {"key": "int", "order": "int", "value": kind}
    df = make_dataframe(spark, columns, [(1, 2, None), (1, 1, old), (None, 1, old)])
    assert to_sorted_tuples(keep_last(df, ["key"], ["order"])) == [
        (None, 1, old),
        (1, 2, None),
    ]
    assert to_sorted_tuples(keep_first(df, ["key"], ["order"])) == [
        (None, 1, old),
        (1, 1, old),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = make_dataframe(
        spark, {"key": "bigint", "label": "int"}, [(n // 2, n) for n in range(400)]
    )
    salted_df = joins.lookup_join(skewed, lookup_df, ["key"], ["row"], how)
    assert_results_equal(salted_df, skewed.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted(skewed, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 500)
    assert list(joins.shard_counts(skewed, ["key"]).values()) == [2]


def test_many_to_many_join_distributes_hot_key_across_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SHARD", 20_000)
    right_df = skewed.withColumnRenamed("row", "other")
    joined_df = joins.many_to_many_join(skewed, right_df, ["key"])
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == skewed.join(right_df, "key").count()
    assert (
        max(rows_per_task) <= sum(rows_per_task) / spark.sparkContext.defaultParallelism
    )


def test_row_numbers_are_consecutive_across_blocks(skewed):
    numbered_df = with_row_numbers(
        skewed, ["key"], floor(col("row") / 70), ["row"], "number"
    )
    key_counts = Counter()
    for _, key, row_number in to_sorted_tuples(numbered_df):
        key_counts[key] += 1
        assert row_number == key_counts[key]


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(2)
    weights = {rng.randrange(-(10**6), 10**6): rng.randrange(1, 9) for _ in range(300)}
    rows = [(1, value, weight) for value, weight in weights.items()] + [
        (1, None, 99),
        (2, None, 1),
    ]
    histogram_df = make_dataframe(
        spark, {"key": "int", "value": "int", "weight": "bigint"}, rows
    )
    sorted_values = sorted(Counter(weights).elements())
    percentiles = {"low": 1, "middle": 50, "top": 100}
    expected = [
        sorted_values[math.ceil(len(sorted_values) * p / 100) - 1]
        for p in percentiles.values()
    ]
    result_df = exact_percentiles(histogram_df, ["key"], "value", "weight", percentiles)
    assert to_sorted_tuples(result_df) == [(1, *expected)]


def test_runs_are_merged_across_blocks(spark):
    labels = "a" * 100 + "b" + "a" * 3 + "c" * 60
    series = [(0, at(12 * 60 * step), label) for step, label in enumerate(labels)]
    df = make_dataframe(
        spark, {"key": "int", "time": "timestamp_ntz", "label": "string"}, series
    )
    runs_df = runs(df, ["key"], "time", same=["label"], max_step=DAY)
    sorted_runs = to_sorted_tuples(
        runs_df.select("first_time", "label", "readings", "next_label")
    )
    expected = [("a", 100, "b"), ("b", 1, "a"), ("a", 3, "c"), ("c", 60, None)]
    assert [row[1:] for row in sorted_runs] == expected


def test_time_range_windows_span_adjacent_blocks(spark):
    hours = set(random.Random(3).sample(range(1000), 800))
    columns = {"key": "int", "time": "timestamp_ntz", "hour": "int"}
    df = make_dataframe(spark, columns, [(0, at(60 * hour), hour) for hour in hours])
    windows = TimeRangeWindows(["key"], "time", before=DAY, after=HOUR)
    result_df = windows.add(
        df, {"back": windows.at("hour", -DAY), "on": windows.at("hour", HOUR)}
    )
    expected = [
        tuple(h if h in hours else None for h in (n, n - 24, n + 1))
        for n in sorted(hours)
    ]
    assert to_sorted_tuples(result_df.select("hour", "back", "on")) == expected


def test_connected_components_of_long_chains_and_stars(spark, as_if_large):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    isolated_nodes = nodes[400:]
    edges = [*itertools.pairwise(chain), *[(star[0], leaf) for leaf in star]]
    labelled_df = with_components(
        make_dataframe(spark, {"node": "bigint"}, [(node,) for node in nodes]),
        "node",
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges),
    )
    components = (
        labelled_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    expected = [chain, star, *[[node] for node in isolated_nodes]]
    assert sorted(sorted(row.nodes) for row in components) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    "connected_sets",
    [
        [{0: [0, 1, 2], 1: [2, 3], 2: [0], 3: [1, 3]}, {4: [4, 5], 5: [5]}, {6: [6]}],
        [{unit: range(70 * unit, 70 * unit + 500) for unit in range(12)}],
    ],
)
def test_constrained_least_squares_fit_matches_numpy(spark, connected_sets):
    rng = random.Random(5)
    cells = [
        (unit, period, rng.uniform(-20, 40))
        for units in connected_sets
        for unit, periods in units.items()
        for period in periods
    ]
    num_periods = 1 + max(period for _, period, _ in cells)
    level_basis, offset_basis = np.split(
        np.eye(num_periods + sum(map(len, connected_sets))), [num_periods]
    )
    equations = [level_basis[period] + offset_basis[unit] for unit, period, _ in cells]
    equations += [sum(offset_basis[unit] for unit in units) for units in connected_sets]
    targets = [value for *_, value in cells] + [0] * len(connected_sets)
    expected = np.linalg.lstsq(np.array(equations), np.array(targets))[0][:num_periods]

    df = make_dataframe(
        spark, {"unit": "int", "period": "bigint", "value": "double"}, cells
    )
    levels = to_sorted_tuples(
        two_way_fit.fit_period_levels(df).select("period", "level")
    )
    assert [level for _, level in levels] == pytest.approx(expected, abs=1e-8)
