"""Test the landing zone, publishing and the collection cycle. Malformed documents are synthetic."""

import json
from datetime import date

import pytest

from tests import builders
from tests.builders import NOON, make_response_body, at, call, make_dataframe
from tests.comparison import list_parquet_files, to_sorted_tuples
from weatherstream.errors import EmptyKeyListError, RejectedInputError
from weatherstream.plans import archives, publishing
from weatherstream.plans.lookups import build_runs
from weatherstream.schemas import CALL_COLUMNS
from weatherstream.sources.landing import OBJECT_COLUMNS, read_object_files
from weatherstream.sources.service import RecordedService

KEY = "landing/a/b: 007/2025-10-26T12-00.json"
NEXT_DAY_KEY = "landing/É %41/2025-10-27T12-00.json"

HOME = builders.city("Twin", 1, 1)
ABROAD = builders.city("Twin", 2, 2, "Bland")
UNRESPONSIVE_CITY = builders.city("Mute", 3, 3)
CALLS = [
    call(1, at(0), HOME, 500),
    call(2, at(0), HOME, 200, make_response_body(NOON, 1)),
    call(3, at(0), ABROAD, 200, make_response_body(NOON, 2)),
    call(4, at(0), UNRESPONSIVE_CITY, None),
    call(5, at(15), HOME, 200, make_response_body(NOON, 3)),
    call(6, at(15), ABROAD, 200, make_response_body(at(15), 4)),
]


def load(spark, load_no, *objects):
    columns = {**OBJECT_COLUMNS, "load_no": "bigint"}
    return make_dataframe(spark, columns, [(*row, load_no) for row in objects])


def keys(spark, *object_keys):
    return make_dataframe(
        spark, {"object_key": "string"}, [(key,) for key in object_keys]
    )


def cycle(spark, site, *run_times):
    service = RecordedService(make_dataframe(spark, CALL_COLUMNS, CALLS))
    cities_df = builders.cities(spark, HOME, ABROAD, UNRESPONSIVE_CITY)
    return to_sorted_tuples(
        site.collection.cycle(cities_df, service, build_runs(spark, run_times))
    )


def read_published_temperatures(spark, site):
    values = [row.msg_value for row in site.topic.read(spark).collect()]
    return sorted(json.loads(value)["current"]["temperature_2m"] for value in values)


def test_put_overwrites_only_matching_key(spark, site):
    site.landing.put(
        load(spark, 1, (KEY, 8, "old"), (NEXT_DAY_KEY, 9, "a\nb"), ("loose", 7, ""))
    )
    site.landing.put(load(spark, 2, (KEY, 1, "lost"), (KEY, 2, "new")))
    result_df = site.landing.get(keys(spark, KEY, "loose", "absent")).select(
        "object_key", "body_text"
    )
    assert to_sorted_tuples(result_df) == [(KEY, "new"), ("loose", "")]

    rows_before = to_sorted_tuples(site.landing.objects(spark))
    site.landing.drop_replaced(spark, [NOON.date()])
    assert to_sorted_tuples(site.landing.objects(spark)) == rows_before
    assert (
        spark.read.parquet(site.settings.path("landing")).count()
        == len(rows_before)
        == 3
    )


def test_rearchiving_overwrites_only_requested_day_partition(spark, site):
    archive = site.table(archives.OBJECT_ARCHIVE)
    archives.write_daily_partitions(
        load(spark, 1, (KEY, 1, "old"), (NEXT_DAY_KEY, 2, "old")), archive
    )
    updated_df = load(spark, 2, (KEY, 3, "new"), (NEXT_DAY_KEY, 4, "new"))
    archives.write_daily_partitions(updated_df, archive, [date(2025, 10, 27)])
    assert to_sorted_tuples(archive.read(spark).select("put_id", "body_text")) == [
        (1, "old"),
        (4, "new"),
    ]
    assert len(list_parquet_files(archive.location)) == 2


def test_read_object_files_uses_relative_paths_as_keys(spark, tmp_path):
    for key in (KEY.replace(":", ","), NEXT_DAY_KEY):
        (tmp_path / key).parent.mkdir(parents=True)
        (tmp_path / key).write_bytes(key.encode())
    objects = read_object_files(spark, str(tmp_path)).collect()
    assert [row.object_key == row.body_text for row in objects] == [True, True]


def test_invalid_objects_are_quarantined_or_raise_in_strict_mode(spark, site):
    bodies = {
        "good": '{"city": "\\u00e9"}',
        "empty": "{}",
        "cut": '{"city',
        "nameless": '{"a": 1}',
    }
    objects_df = load(spark, 1, *[(key, 1, body) for key, body in bodies.items()])
    keys_df = keys(spark, *bodies, "good", "gone")
    quarantine = site.quarantine(publishing.REJECTED_OBJECTS)
    with pytest.raises(RejectedInputError, match="cut.*not_json"):
        publishing.publish(keys_df, objects_df, site.topic, quarantine, strict=True)

    publishing.publish(keys_df, objects_df, site.topic, quarantine)
    published = to_sorted_tuples(site.topic.read(spark).select("msg_key", "msg_value"))
    assert published == [("é".encode(), bodies["good"].encode())] * 2
    quarantined = to_sorted_tuples(
        quarantine.read(spark).select("object_key", "verdict")
    )
    assert quarantined == [
        ("cut", "not_json"),
        ("gone", "missing"),
        ("nameless", "no_city"),
    ]


def test_sequential_cycles_and_reruns(spark, site):
    assert cycle(spark, site, at(0)) == [(at(0), 3, 1, 1, 1, 2)]
    assert cycle(spark, site, at(15)) == [(at(15), 3, 1, 2, 1, 2)]
    assert read_published_temperatures(spark, site) == [2, 2, 3, 4]

    landing_files = list_parquet_files(site.settings.path("landing"))
    assert cycle(spark, site, at(15)) == [(at(15), 3, 1, 2, 1, 2)]
    assert list_parquet_files(site.settings.path("landing")) == landing_files

    site.collection.publish(build_runs(spark, [at(0)]))
    assert read_published_temperatures(spark, site) == [2, 2, 2, 2, 3, 3, 4, 4]
    with pytest.raises(EmptyKeyListError):
        site.collection.publish(build_runs(spark, [at(30)]))


def test_strict_cycle_writes_no_objects_if_request_times_out(spark, strict_site):
    with pytest.raises(RejectedInputError, match="Mute.*timeout"):
        cycle(spark, strict_site, at(0))
    assert strict_site.landing.objects(spark).isEmpty()
