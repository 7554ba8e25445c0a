"""Test the relational readings table against an in-process database."""

from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import NOON, at, make_reading, readings
from tests.comparison import assert_results_equal, to_sorted_tuples
from weatherstream.deployment import Deployment
from weatherstream.plans import dashboard
from weatherstream.plans.cities import load_new_cities
from weatherstream.schemas import CITY_KEY
from weatherstream.sources.database import ReadingsDatabase, in_process_database
from weatherstream.sources.dataset import Dataset


@pytest.fixture
def database(spark):
    with in_process_database(spark) as database:
        yield database


def test_rows_round_trip_and_duplicates_get_new_ids(spark, database):
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    edge_case_rows = [
        make_reading(name, dst_gap_time) for name in ("blank ", "😀" * 255, "")
    ]
    input_df = readings(spark, [*edge_case_rows, {}]).drop("id")
    for _ in range(2):
        database.create(spark)
        database.append(input_df)
    assert_results_equal(database.read(spark).drop("id"), input_df.union(input_df))
    assert database.read(spark).select("id").distinct().count() == 8


def test_naive_timestamps_are_unaffected_by_jvm_dst_transitions(spark, database):
    assert spark._jvm.java.util.TimeZone.getDefault().getID() == "Europe/Madrid"
    times = [
        datetime(2025, 3, 30, 2, 30),
        *[datetime(2025, 10, 26, hour, 30) for hour in range(3)],
    ]
    database.append(readings(spark, [make_reading("A", time) for time in times]))
    assert to_sorted_tuples(database.read(spark).select("event_time")) == [
        (time,) for time in times
    ]
    cast_query = (
        'SELECT CAST("event_time" AS VARCHAR(19)) AS stored FROM "weather_readings"'
    )
    assert to_sorted_tuples(database.query(spark, cast_query)) == [
        (str(time),) for time in times
    ]
    assert database.read(spark, since=times[2]).count() == 2


def test_pushed_down_panel_aggregations_match_spark(spark, database, tmp_path):
    minute_offsets = [-3000, -1441, -1440, -61, -60, -59.99, 0, 0, 500]
    rows = [
        make_reading("A", at(n), n, weathercode=int(n) % 4, precipitation=0.5)
        for n in minute_offsets
    ]
    readings_df = readings(spark, [*rows, make_reading("B", NOON, None), {}])
    database.append(readings_df)
    output_dirs = str(tmp_path / "inside"), str(tmp_path / "outside")
    dashboard.refresh_from_database(spark, database, output_dirs[0], NOON)
    dashboard.refresh(readings_df, output_dirs[1], NOON)
    assert_results_equal(
        *[dashboard.read_stacked(spark, output_dir) for output_dir in output_dirs]
    )


def test_jdbc_cities_table_matches_file_backed_table(
    spark, site, database, awkward_dir, tmp_path
):
    settings = replace(site.settings, jdbc_url=database.url, jdbc_cities_table="cities")
    jdbc_site = Deployment(replace(settings, home=str(tmp_path / "relational")))
    dataset, reports = Dataset(spark, awkward_dir), []
    for deployment in (site, jdbc_site):
        deployment.cities.create(spark)
        deployment.cities.insert_missing(dataset.cities(), CITY_KEY)
        for _ in range(2):
            load_new_cities(
                dataset.city_lines(), deployment.cities, deployment.rejected_lines
            )
        reports.append(
            deployment.collection.cycle(
                deployment.cities.read(spark), dataset.service(), dataset.runs()
            )
        )
    assert_results_equal(jdbc_site.cities.read(spark), site.cities.read(spark))
    assert_results_equal(*reports)


@pytest.mark.parametrize("name", ["x" * 256, "😀" * 256])
def test_table_rejects_text_exceeding_max_length(spark, database, name):
    with pytest.raises(Py4JJavaError):
        database.append(readings(spark, [make_reading(name, NOON)]))
    assert database.read(spark).isEmpty()


def test_postgresql_ddl_has_identity_column_and_varchar_limit():
    database = ReadingsDatabase("jdbc:postgresql://db.invalid/weather")
    [statement] = database.create_statements()
    assert '"event_time" TIMESTAMP,' in statement
    assert database.options()["stringtype"] == "unspecified"
    assert '"id" BIGINT GENERATED ALWAYS AS IDENTITY' in statement
    assert '"city" VARCHAR(255)' in statement
