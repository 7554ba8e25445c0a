"""Tests that sketch estimates stay within their error bounds relative to exact counts."""

import random
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from tests.builders import make_dataframe
from weatherstream.analytics import sketches
from weatherstream.queries import readings, topic


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return data_root / "sf0.1" if request.param == "recorded" else awkward_dir


@pytest.fixture
def stored(data_dir):
    pdf = pd.read_parquet(data_dir / "weather_readings.parquet").dropna(
        subset="event_time"
    )
    return pdf.assign(day=pdf.event_time.dt.date)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, stored):
    readings_by_day = dict(list(stored.dropna(subset="city").groupby("day")))
    result = readings.approx_reporting_cities(spark, str(data_dir)).collect()
    assert {row.event_date for row in result} == set(readings_by_day)
    for row in result:
        day_pdf = readings_by_day[row.event_date]
        trailing_week = readings_by_day.keys() & {
            row.event_date - timedelta(days_ago) for days_ago in range(7)
        }
        exact_counts = (
            day_pdf.city.nunique(),
            len(day_pdf.drop_duplicates(["city", "event_time"])),
            pd.concat([readings_by_day[day].city for day in trailing_week]).nunique(),
        )
        assert row.row_count == len(day_pdf)
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, stored):
    melted_pdf = stored.melt("day", list(sketches.QUANTILE_MEASURES)).dropna()
    groups = dict(list(melted_pdf.groupby(["day", "variable"]).value))
    result = readings.approx_measure_quantiles(spark, str(data_dir)).collect()
    assert {row[:2] for row in result} == set(groups)
    for row in result:
        values = groups[row[:2]].to_numpy()
        assert row.value_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_replay_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, stored
):
    stored_keys_pdf = stored[["city", "event_time"]].drop_duplicates()
    screened_pdf = (
        topic.approx_replay_screen(spark, str(data_dir)).toArrow().to_pandas()
    )
    keys_pdf = screened_pdf[["city", "event_time", "maybe_stored"]].drop_duplicates()
    keys_pdf = keys_pdf.merge(stored_keys_pdf, how="left", indicator="found_in")
    is_stored = keys_pdf.found_in == "both"
    assert not keys_pdf.duplicated(["city", "event_time"]).any()
    assert keys_pdf.maybe_stored[is_stored].all()
    assert keys_pdf.maybe_stored[~is_stored].sum() <= 0.02 * (~is_stored).sum() + 5


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {b"\xff": 30_000, b"": 1_000, b"cool": 499, None: 7}
    keys = [*Counter(counts).elements(), *[b"%d" % n for n in range(68_501)]]
    random.Random(6).shuffle(keys)
    result = sketches.hot_keys(
        make_dataframe(spark, {"msg_key": "binary"}, zip(keys))
    ).collect()
    assert {row.msg_key for row in result} == {b"\xff", b""}
    for row in result:
        assert row.total_messages == 100_000
        assert row.messages == pytest.approx(counts[row.msg_key], abs=500)
