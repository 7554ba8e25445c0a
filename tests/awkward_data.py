"""Generate a small random dataset with far more edge cases than the recorded one.

All data is synthetic, and the malformed CSV lines and JSON payloads are intentional. It covers
key skew (a third of the cities share one name), duplicate coordinates, the poles and the
antimeridian, timestamps with microseconds, before 1970 and in DST gaps, and multi-week time series.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders
from weatherstream import schemas
from weatherstream.sources.dataset import TABLES

COMMON_CITY_NAME = "Springfield"
EDGE_CASE_NAMES = [
    "Coruña",
    "Coruña",
    " coruña ",
    "CORUÑA",
    "007",
    "7",
    "a/b: c",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "😀" * 100,
    "￮",
    "50%=x",
    "",
]
CLUSTER_CENTRES = [(40, -3), (-17, 180), (89.9, 0), (-89.9, 90), (0, 0)]
WEATHER_CODES = [0, 0, 1, 3, 4, 45, 46, 48, 51, 67, 68, 71, 77, 80, 99, 100, -1, None]
EDGE_TEMPERATURES = [-10.0, 15.0, 30.0, 50.0, -999.0, 60.0]
INVALID_JSON_PAYLOADS = [
    "",
    " ",
    "{}",
    " { } ",
    "[]",
    "null",
    "0",
    "-0.0e3",
    '""',
    "false",
    "true",
    "7",
    '"text"',
    "<html>",
    '{"city": "cut',
    "{'city': 'x'}",
    '[{"city": "x"}]',
    '{"city": "x"} trailing',
    '{"city": "x"}{"city": "y"}',
    '{"city": "x"}}',
    '{"city": 12}',
    '{"City": "x"}',
    '{"city": "x", "current": "text"}',
    '{"city": "x", "current": {"time": 5}}',
    '{"city": "x", "current": {"time": "2025-02-30T10:00"}}',
    '{"latitude": "1.5"}',
    '{"current": {"time": "2025-10-26T24:00", "cloud_cover": 5.0}}',
    '{"current": []}',
    '{"city": "x", "current": {"time": "2025-10-26T10:00:00"}}',
    '{"timezone": "%s"}' % ("z" * 101),
    '{"city": "%s", "current": {"time": "2025-10-26T10:00"}}' % ("😀" * 255),
    '{"city": "%s", "current": {"time": "2025-10-26T10:00"}}' % ("x" * 256),
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    '"a,b"',
    '"a""b"',
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    " 1",
    "+1",
    "-0.0000005",
    "1e2",
    "999.9999995",
    "12.3456785",
    "9223372036854775807",
    "9223372036854775808",
    "1.",
    "x" * 51,
    '""""',
]


def write(output_dir: Path, seed: int = 0) -> None:
    """Generate all six tables and write them to `output_dir` as Parquet."""
    rng = random.Random(seed)
    cities = _generate_cities(rng)
    messages, puts = _generate_messages_and_puts(rng, cities)
    tables = {
        "cities": cities,
        "city_file_lines": _generate_city_lines(rng, cities),
        "api_responses": _generate_api_calls(rng, cities),
        "landing_puts": puts,
        "topic_messages": messages,
        "weather_readings": _generate_stored_readings(rng, cities),
    }
    for name, rows in tables.items():
        pq.write_table(
            builders.make_arrow_table(TABLES[name], rows),
            output_dir / f"{name}.parquet",
        )


def write_empty_tables(output_dir: Path) -> None:
    """Write all six tables to `output_dir` with their schemas but no rows."""
    for name, columns in TABLES.items():
        pq.write_table(
            builders.make_arrow_table(columns, []), output_dir / f"{name}.parquet"
        )


def _generate_cities(rng: random.Random) -> list[dict]:
    keys = [(COMMON_CITY_NAME, f"Land {i:02}") for i in range(50)]
    keys += [
        (name, f"Land {i:02}")
        for name in EDGE_CASE_NAMES
        for i in range(len(name) % 2 + 1)
    ]
    keys += [(f"Town {i}", f"Land {i % 3:02}") for i in range(70)]
    rows = []
    for name, country in keys:
        lat, lng = rng.choice(CLUSTER_CENTRES)
        lat = max(-90, min(90, lat + rng.uniform(-0.3, 0.3)))
        lng = (
            lng + rng.uniform(-0.3, 0.3) * (600 if abs(lat) > 89 else 1) + 180
        ) % 360 - 180
        edge_coords = [(40.1, -3.1)] * 6 + [
            (None, 3),
            (95, 3),
            (-17, 180),
            (-17, -180),
            (60, 100),
        ]
        if rng.random() < 0.2:
            lat, lng = rng.choice(edge_coords)
        attributes = {
            "admin_name": rng.choice(["North", "South", None]),
            "capital": rng.choice(["NaN", None]),
            "population": rng.choice([None, 0, -5, 100, 100, rng.randrange(10**6)]),
        }
        rows.append(builders.city(name, lat, lng, country, **attributes))
    return rows


def _generate_city_lines(rng: random.Random, cities: list[dict]) -> list[tuple]:
    def quote_field(value: object) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    rows = []
    for file_id in (5, 3, 9):
        rows.append((file_id, 1, f"{file_id}.csv", "﻿city,lat,lng"))
        for line_no in range(2, 150):
            row = dict(rng.choice(cities))
            if rng.random() < 0.5:
                row["city"] = f"New {rng.randrange(20)}"
            fields = [quote_field(row.get(name)) for name in schemas.CITY_COLUMNS]
            if rng.random() < 0.7:
                fields[rng.randrange(9)] = rng.choice(EDGE_CASE_CSV_FIELDS)
            n_fields = rng.choice([9] * 12 + [0, 8, 10])
            rows.append(
                (
                    file_id,
                    line_no,
                    f"{file_id}.csv",
                    ",".join([*fields, "x"][:n_fields]),
                )
            )
    return rows


def _generate_reading(rng: random.Random, city: dict, utc: datetime) -> dict:
    def snap_to_grid(value: object) -> float | None:
        return None if value is None else round(float(value) * 16) / 16

    utc_offset = rng.choice([0, 3600, 3600, 3600, -12600])
    row = builders.make_reading(
        city["city"],
        utc + timedelta(seconds=utc_offset),
        rng.choice([round(rng.gauss(15, 2), 1)] * 40 + EDGE_TEMPERATURES),
        latitude=snap_to_grid(city["lat"]),
        longitude=snap_to_grid(city["lng"]),
        utc_offset_seconds=utc_offset,
        elevation=float(rng.randrange(0, 900, 7)),
        relative_humidity_2m=float(rng.randrange(-2, 103)),
        precipitation=rng.choice([0.0, 0.0, -0.0, 0.1, 0.7, 2.5, -1.0]),
        weathercode=rng.choice(WEATHER_CODES),
        pressure_msl=rng.choice([1013.0, 1009.5, 0.0]),
        wind_speed_10m=rng.choice([0.0, 0.9, 1.0, 14.5, -1.0]),
        wind_direction_10m=rng.choice(
            [0, 22, 23, 337, 338, 360, 361, rng.randrange(360)]
        ),
        wind_gusts_10m=float(rng.randrange(5)),
        temperature_unit=rng.choice(["°C"] * 20 + ["°F", "K"]),
        wind_speed_unit=rng.choice(["km/h"] * 9 + ["m/s", "mp/h", "kn", "?"]),
    )
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _generate_stored_readings(rng: random.Random, cities: list[dict]) -> list[dict]:
    all_cities = [*cities, builders.city("Unlisted", 40.2, -3.2)]
    runs = [builders.at(minutes) for minutes in (-1500, -120, -105, -60, 0, 15)]
    rows = [
        _generate_reading(rng, c, utc)
        for c in all_cities
        for utc in runs
        if rng.random() < 0.8
    ]
    for edge_time in (
        datetime(2025, 3, 30, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500),
    ):
        rows += [
            _generate_reading(rng, city, edge_time)
            for city in rng.sample(all_cities, 5)
        ]

    intervals = [900] * 12 + [0, 1800, 1800.000001, 900.5, 7, 3600, 10800, 10801, 86400]
    for city in (cities[0], cities[60], cities[-1]):
        utc, stuck_values = datetime(2025, 9, 1), {}
        for _ in range(700):
            utc += timedelta(seconds=rng.choice(intervals))
            if rng.random() < 0.3:
                utc = utc.replace(minute=utc.minute // 15 * 15, second=0, microsecond=0)
            row = _generate_reading(rng, city, utc)
            if rng.random() < 0.1:
                stuck_columns = [
                    "weathercode",
                    "temperature_2m",
                    "pressure_msl",
                    "wind_speed_10m",
                ]
                stuck_values = {
                    name: row[name] for name in stuck_columns[: rng.choice([1, 4])]
                }
            rows.append({**row, **stuck_values})
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return [{"id": 3 * i, **row} for i, row in enumerate(rows)]


def _generate_messages_and_puts(
    rng: random.Random, cities: list[dict]
) -> tuple[list[dict], list[tuple]]:
    city_sample = [*cities[:6], *rng.sample(cities[50:], 10)]
    messages = []
    puts = []
    now = datetime(2025, 10, 25, 22)
    for i in range(1500):
        now += timedelta(
            seconds=rng.choice([0, 0, 0.0015, 60, 60, 300] * 50 + [3600, 7200])
        )
        if rng.random() < 0.3:
            now = (now + timedelta(seconds=59.9999)).replace(second=0, microsecond=0)
        run_at = now.replace(minute=now.minute // 15 * 15, second=0, microsecond=0)
        utc = run_at - timedelta(
            minutes=rng.choice([0] * 9 + [7, 15, 30, 60, 105, 1500, -600])
        )
        message = builders.make_message(
            i * 9_000, now, _generate_reading(rng, rng.choice(city_sample), utc)
        )
        if rng.random() < 0.08:
            message["msg_value"] = rng.choice(INVALID_JSON_PAYLOADS).encode()
        key = (
            f"landing/{(message['msg_key'] or b'').decode()}/{utc:%Y-%m-%dT%H-%M}.json"
        )
        key = rng.choice(
            [key] * 30 + ["loose.json", "landing/x/2025-13-01T00-00.json", "a/b/"]
        )
        put_at = now - timedelta(seconds=rng.choice([0, 0.0004, 30, 900, 900.001, -1]))
        puts.append((i, run_at, put_at, key, message["msg_value"].decode()))
        if rng.random() < 0.02:
            message["msg_value"] = rng.choice([None, b'{"city": "\xff"}'])
        messages.append({**message, "partition_no": rng.choice([0, 0, 0, 1, 7])})
    return messages, puts


def _generate_api_calls(rng: random.Random, cities: list[dict]) -> list[dict]:
    rows = [builders.call(0, builders.at(-15), cities[0], 500)]
    for run_at in (builders.at(0), builders.at(15), builders.at(1440.001)):
        for city in rng.choices(cities, k=220):
            observed_at = run_at - timedelta(minutes=rng.choice([0, 0, 15]))
            body = builders.make_response_body(
                observed_at, rng.randrange(30)
            ) + rng.choice(["", " \n"])
            body = rng.choice(
                [body] * 4 + [None, rng.choice(INVALID_JSON_PAYLOADS[:22])]
            )
            status = rng.choice([200] * 5 + [429, 500, None])
            elapsed_ms = rng.choice(
                [None, -3, rng.randrange(50), rng.randrange(500_000)]
            )
            call = builders.call(len(rows), run_at, city, status, body)
            rows.append({**call, "elapsed_ms": elapsed_ms})
    return rows + rng.sample(rows, 40)
