"""Tests for envelope decoding. The malformed documents are synthetic."""

import json
import random

import pytest

from tests.builders import (
    NOON,
    make_envelope,
    make_dataframe,
    make_message,
    make_reading,
)
from tests.comparison import to_sorted_tuples
from weatherstream.analytics.operations import schema_drift
from weatherstream.operators.envelopes import decode
from weatherstream.schemas import (
    ENVELOPE_SECTIONS,
    MEASURES,
    MESSAGE_COLUMNS,
    READING_COLUMNS,
    STATION_COLUMNS,
)

DECLARED_FIELDS = {**STATION_COLUMNS, **ENVELOPE_SECTIONS}
SCALARS = [
    None,
    True,
    0,
    -(2**31),
    2**31,
    10**30,
    1.0,
    -2.5e-7,
    "",
    "7",
    "Infinity",
    "é",
]
CONTAINERS = [
    [],
    [1],
    [[]],
    [{"is_day": 1}],
    {},
    {"is_day": "x"},
    {"a": {"current": 1}},
]


def decode_values(spark, *values):
    rows = [(value.encode() if isinstance(value, str) else value,) for value in values]
    return (
        decode(make_dataframe(spark, {"msg_value": "binary"}, rows))
        .toArrow()
        .to_pylist()
    )


def test_decode_maps_each_field_to_its_column(spark):
    measures = {name: index for index, name in enumerate(MEASURES)}
    station = {"timezone": "Z", "timezone_abbreviation": "z", "elevation": 7}
    reading = make_reading(
        "A Coruña", NOON, interval_sec=900, generationtime_ms=8, **station, **measures
    )
    [row] = decode_values(spark, make_envelope(reading))
    assert {name: row[name] for name in READING_COLUMNS} == reading


def test_missing_and_unknown_fields_decode_to_nulls(spark):
    for row in decode_values(
        spark, "{}", '{"City": "x", "current": null, "rejected": 1}'
    ):
        assert row["well_formed"] and row["reason"] is None
        assert {row[name] for name in READING_COLUMNS} == {None}


def test_string_field_accepts_any_json_type(spark):
    rows = decode_values(spark, '{"city": 12}', '{"city": true}', '{"city": {"a":[1]}}')
    assert [row["city"] for row in rows] == ["12", "true", '{"a":[1]}']


def test_decode_reports_rejection_reasons(spark):
    expected = {
        None: None,
        json.dumps({"city": "😀" * 255}): None,
        json.dumps({"city": "x" * 256}): "too_long",
        json.dumps({"current_units": {"wind_speed_10m": "x" + " " * 20}}): "too_long",
        '{"latitude": "1.5"}': "wrong_type",
        '{"latitude": "NaN"}': "wrong_type",
        '{"latitude": ""}': "wrong_type",
        '{"current": []}': "wrong_type",
        '{"current": ""}': "wrong_type",
        '{"current": {"is_day": true}}': "wrong_type",
        '{"current": {"is_day": 1.0}}': "wrong_type",
        '{"current": {"is_day": {"a": 1}}}': "wrong_type",
        '{"utc_offset_seconds": 2147483648}': "wrong_type",
        "": "not_json_object",
        "null": "not_json_object",
        "[{}]": "not_json_object",
        "﻿{}": "not_json_object",
        "{'city': 'x'}": "not_json_object",
        '{"latitude": "1.5"': "not_json_object",
        b'{"city": "\xff"}': "not_json_object",
    }
    assert (
        dict(zip(expected, [row["reason"] for row in decode_values(spark, *expected)]))
        == expected
    )


def matches_type(value, data_type):
    if value is None or data_type == "string":
        return True
    if data_type == "int":
        return type(value) is int and -(2**31) <= value < 2**31
    if data_type == "double":
        return type(value) in (int, float)
    return isinstance(value, dict) and all(
        matches_type(value.get(name), data_type[name]) for name in data_type
    )


def test_type_validation_matches_python_reference_on_fuzzed_fields(spark):
    rng, documents = random.Random(7), []
    for _ in range(5000):
        document = json.loads(make_envelope(make_reading("A", NOON)))
        sections = [
            (document[name], fields) for name, fields in ENVELOPE_SECTIONS.items()
        ]
        for section, fields in rng.choices(
            [(document, DECLARED_FIELDS), *sections], k=2
        ):
            section[rng.choice([*fields, "extra"])] = rng.choice(SCALARS + CONTAINERS)
        documents.append(document)
    for document, row in zip(
        documents, decode_values(spark, *map(json.dumps, documents))
    ):
        assert row["well_formed"] == matches_type(document, DECLARED_FIELDS), document
        if row["well_formed"]:
            expected = [(document["current"] or {}).get(name) for name in MEASURES]
            assert [row[name] for name in MEASURES] == pytest.approx(expected)
        else:
            assert row["reason"] == "wrong_type"


def test_schema_drift_keeps_last_duplicate_key_and_decodes_escapes(spark):
    document = b'{"\\u0063ity": 1, "city": "0", "current": {"a": null, "a": [1], "0": {"b": 1}}}'
    drift_df = schema_drift(
        make_dataframe(spark, MESSAGE_COLUMNS, [make_message(1, NOON, document)])
    )
    assert to_sorted_tuples(
        drift_df.select("section", "field_name", "json_type", "declared")
    ) == [
        ("current", "0", "object", False),
        ("current", "a", "array", False),
        ("top", "city", "string", True),
        ("top", "current", "object", True),
    ]
