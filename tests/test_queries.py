"""Tests that queries expressible in plain SQL match the SQL result on recorded and edge-case data."""

import pytest

from tests import awkward_data
from weatherstream.errors import EmptyKeyListError
from weatherstream.queries.catalogue import all_queries

QUERIES = all_queries()

# Queries whose plan changes when the data is too large to broadcast or process in a single task.
SIZE_DEPENDENT = [
    "cities_ingest",
    "city_agglomerations",
    "city_name_conflicts",
    "condition_spells",
    "frozen_feeds",
    "landing_backfill",
    "landing_publish",
    "missing_city_estimates",
    "nearest_cities",
    "neighbour_temperature_check",
    "population_weighted_weather",
    "rain_systems",
    "reading_gaps",
    "reading_revisions",
    "readings_city_match",
    "readings_dedupe",
    "readings_upsert",
    "region_daily_rollup",
    "temperature_anomalies",
    "topic_quarantine",
    "weather_fetch_to_landing",
    "weather_lookup",
    "weather_lookup_failures",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    awkward_data.write_empty_tables(directory)
    return directory


def test_publishing_from_empty_table_raises_error(spark, empty_dir):
    with pytest.raises(EmptyKeyListError):
        QUERIES["landing_publish"](spark, str(empty_dir))
