"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import evaluate, make_dataframe
from weatherstream.functions import clock, json_text, object_keys, text, weather

DST_GAP_TIME = datetime(2025, 3, 30, 2, 30)
DST_OVERLAP_TIME = datetime(2025, 10, 26, 2, 30)
EDGE_CASE_TIMES = [
    DST_GAP_TIME,
    DST_OVERLAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]


def test_truncation_preserves_wall_clock_time(spark):
    time_col = col("value")
    values = [*EDGE_CASE_TIMES, None]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0)
        for timestamp in EDGE_CASE_TIMES
    ]
    days = [hour.replace(hour=0) for hour in hours]
    assert evaluate(spark, clock.hour_start(time_col), "timestamp_ntz", values) == [
        *hours,
        None,
    ]
    assert evaluate(spark, clock.day_start(time_col), "timestamp_ntz", values) == [
        *days,
        None,
    ]


def test_microsecond_conversion_round_trips(spark):
    values = [*EDGE_CASE_TIMES, datetime.min, datetime.max, None]
    round_trip_expr = clock.from_micros(clock.to_micros(col("value")))
    assert evaluate(spark, round_trip_expr, "timestamp_ntz", values) == values


def test_parse_local_minute_requires_exact_format_and_valid_time(spark):
    valid_times = {
        "2025-03-30T02:30": DST_GAP_TIME,
        "2025-10-26T02:30": DST_OVERLAP_TIME,
    }
    out_of_range = [
        "2025-02-30T10:00",
        "2025-13-01T10:00",
        "2025-10-26T24:00",
        "2025-10-26T10:60",
    ]
    malformed = [
        "2025-10-26T10:00:00",
        "2025-10-26 10:00",
        "2025-10-26T10:00\n",
        "",
        None,
    ]
    parse_expr = clock.parse_local_minute(col("value"))
    assert evaluate(spark, parse_expr, "string", valid_times) == list(
        valid_times.values()
    )
    assert set(evaluate(spark, parse_expr, "string", out_of_range + malformed)) == {
        None
    }


def test_condition_label_boundaries(spark):
    codes_by_label = {
        "Clear Sky": [0],
        "Partly Cloudy": [1, 3],
        "Foggy": [45, 48],
        "Rainy": [51, 67],
        "Snowy": [71, 77],
        "Stormy": [80, 99],
        "Other": [-1, 4, 44, 46, 47, 49, 50, 68, 70, 78, 79, 100, None],
    }
    pairs = [(code, label) for label, codes in codes_by_label.items() for code in codes]
    df = make_dataframe(spark, {"weathercode": "int", "wanted": "string"}, pairs)
    assert (
        df.filter(~weather.condition_label().eqNullSafe(col("wanted"))).collect() == []
    )


def test_temperature_band_boundaries(spark):
    temperatures = [-10.1, -10.0, 14.9, 15.0, 29.9, 30.0, 50.0, 50.1, None]
    bands = evaluate(
        spark, weather.temperature_band(col("value")), "double", temperatures
    )
    assert bands == [
        None,
        "Cold",
        "Cold",
        "Moderate",
        "Moderate",
        "Hot",
        "Hot",
        None,
        None,
    ]


def test_csv_quoting(spark):
    expected = {
        "a, b,": ["a", " b", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b, "c",""""': ['a"b', ' "c"', '"'],
        "a,b": None,
        "a,b,c,d": None,
        '"a",b,c,d': None,
        '"open,b,c': None,
        '"a"b,c,d': None,
    }
    fields = text.parse_csv_fields(col("value"), 3)
    assert evaluate(spark, fields, "string", expected) == list(expected.values())


def test_object_keys_round_trip_any_city_name(spark):
    names = ["A Coruña", "L'Hosp/x: y", "007", " two\nlines "]
    key = object_keys.object_key(col("value"), lit("2025-10-26T02:30"))
    city, time = object_keys.parse_key(key)
    assert evaluate(spark, key, "string", ["a:b"]) == [
        "landing/a:b/2025-10-26T02-30.json"
    ]
    assert evaluate(spark, city, "string", names) == names
    assert set(evaluate(spark, time, "string", names)) == {"2025-10-26T02-30"}
    assert set(evaluate(spark, object_keys.parse_key_date(key), "string", names)) == {
        date(2025, 10, 26)
    }


def test_detects_all_empty_document_variants(spark):
    empty = ["{}", " {\n} ", "[ ]", "null", '""', "false", "0", "-0.00", "0e7"]
    others = ['{"a":0}', "[0]", '" "', "true", "0.1", "00", "", "nul"]
    is_empty = json_text.is_empty_document(col("value"))
    assert all(evaluate(spark, is_empty, "string", empty))
    assert not any(evaluate(spark, is_empty, "string", others))


def test_set_field_preserves_other_fields(spark):
    documents = [
        '{"a": null, "b": [1.50, {"city": "inner"}]} \n',
        '{"city": "old", "a": null, "b": {"c": "\\u00b0"}}',
        '{"\\u0063ity": 5, "a": 1}',
    ]
    name = 'say "hi" \\ 😀'
    update_expr = json_text.set_field(col("value"), "city", lit(name))
    for before, after in zip(
        documents, evaluate(spark, update_expr, "string", documents)
    ):
        assert json.loads(after) == {**json.loads(before), "city": name}
        assert len(json.loads(after, object_pairs_hook=list)) == len(json.loads(after))


@pytest.fixture(scope="module")
def damaged_documents():
    """Return handcrafted edge cases and random one- or two-character mutations of a document."""
    valid_document = '{"a": -1.5e+3, "b\\"1": "x\\n\\u00e9:", "c": {"d": [0, true, null, "9"]}, "e": 10}'
    rng = random.Random(1)
    documents = [
        "{} {}",
        "{},{}",
        '{},null],"x":[0',
        '{},null],"intact":true}',
        '{"a": NaN}',
    ]
    for _ in range(3000):
        characters = list(valid_document)
        for index in rng.sample(range(len(valid_document)), rng.choice([1, 2])):
            random_char = rng.choice("\"'\\{}[]:, \t0.e-x")
            characters[index] = rng.choice(
                ["", random_char, characters[index] + random_char]
            )
        documents.append("".join(characters))
    return documents


def is_strict_json_object(document):
    try:
        return isinstance(json.loads(document, parse_constant=int), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("as_shape", [False, True])
def test_is_object_matches_strict_json_parser(spark, damaged_documents, as_shape):
    value = json_text.mask_values(col("value")) if as_shape else col("value")
    results = evaluate(spark, json_text.is_object(value), "string", damaged_documents)
    document_results = zip(damaged_documents, results)
    assert [
        document
        for document, accepted in document_results
        if accepted != is_strict_json_object(document)
    ] == []


def test_documents_differing_only_in_values_match_after_masking(spark):
    documents = [
        json.dumps({"a1": 2.5, "b": "x"}),
        json.dumps({"a1": -7, "b": '"é' * 20_000}),
    ]
    assert (
        len(
            set(
                evaluate(
                    spark, json_text.mask_values(col("value")), "string", documents
                )
            )
        )
        == 1
    )
