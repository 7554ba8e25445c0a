"""Tests that the neighbour check is exact and its shuffle size does not grow with the pair count."""

import random
import re

import numpy as np
import pytest

from tests.builders import NOON, make_reading, readings
from tests.comparison import to_sorted_tuples
from weatherstream.analytics.nearby_readings import disagreements
from weatherstream.operators import local_medians


def generate_random_sites(count, latitude_range, longitude_range):
    """Generate synthetic site readings with one timestamp and widely varying temperatures."""
    rng = random.Random(5)
    return [
        make_reading(
            f"Site {index}",
            NOON,
            round(rng.gauss(10, 8), 1),
            latitude=rng.uniform(*latitude_range),
            longitude=(rng.uniform(*longitude_range) + 180) % 360 - 180,
            elevation=0.0,
        )
        for index in range(count)
    ]


def compare_sites_brute_force(sites):
    lat, lng = (
        np.radians([site[name] for site in sites]) for name in ("latitude", "longitude")
    )
    temps = np.array([site["temperature_2m"] for site in sites])
    for i in range(len(sites)):
        lng_term = np.cos(lat) * np.cos(lat[i]) * np.sin((lng - lng[i]) / 2) ** 2
        distances_km = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.minimum(np.sin((lat - lat[i]) / 2) ** 2 + lng_term, 1))
            )
        )
        neighbour_temps = temps[(distances_km <= 50) & (np.arange(len(sites)) != i)]
        if len(neighbour_temps) >= 3 and abs(temps[i] - np.median(neighbour_temps)) > 8:
            yield i + 1, np.median(neighbour_temps), len(neighbour_temps)


@pytest.mark.parametrize("points_per_shard", [40, 5_000])
def test_medians_match_brute_force_across_tiles_date_line_and_pole(
    spark, monkeypatch, points_per_shard
):
    monkeypatch.setattr(local_medians, "POINTS_PER_SHARD", points_per_shard)
    sites = [
        *generate_random_sites(1500, (-0.7, 0.7), (179.3, 180.7)),
        *generate_random_sites(300, (89.2, 90), (-180, 180)),
        *generate_random_sites(500, (40, 50), (0, 12)),
    ]
    result_df = disagreements(readings(spark, sites)).select(
        "id", "neighbour_median", "neighbours"
    )
    assert sorted(to_sorted_tuples(result_df)) == list(compare_sites_brute_force(sites))


def test_dense_area_shuffles_few_rows_per_site(spark, monkeypatch, capsys):
    dense_df = readings(spark, generate_random_sites(1000, (45, 45.2), (7, 7.2)))
    original_checkpoint = type(dense_df).checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain("formatted")
        return checkpointed_df

    monkeypatch.setattr(type(dense_df), "checkpoint", checkpoint_and_explain)
    assert not disagreements(dense_df).checkpoint().isEmpty()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 1000 <= sum(map(float, shuffle_row_counts)) <= 10 * 1000
