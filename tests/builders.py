"""Builders for synthetic test rows, JSON payloads and tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from weatherstream import schemas

NOON = datetime(2025, 10, 26, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(9,6)": pa.decimal128(9, 6),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after noon on the day DST ends."""
    return NOON + timedelta(minutes=minutes)


def make_arrow_table(
    columns: schemas.Columns, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable
) -> DataFrame:
    """Build a DataFrame from tuples or mappings, as in `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(columns, rows), schemas.ddl(columns))


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` on each of `values`, supplied in a column named `value`."""
    df = make_dataframe(spark, {"value": data_type}, [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def make_coordinate(value: float | None) -> Decimal | None:
    """Convert a coordinate to the decimal format used by the cities table."""
    return None if value is None else Decimal(f"{value:.6f}")


def city(
    name: str, lat: float | None, lng: float | None, country: str = "Aland", **fields
) -> dict:
    """Build a row for the cities table."""
    return {
        "city": name,
        "lat": make_coordinate(lat),
        "lng": make_coordinate(lng),
        "country": country,
        **fields,
    }


def cities(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a cities DataFrame."""
    return make_dataframe(spark, schemas.CITY_COLUMNS, rows)


def make_reading(
    name: str | None, time: datetime | None, celsius: float | None = 10.0, **fields
) -> dict:
    """Build a weather reading that defaults to UTC and metric units."""
    return {
        "city": name,
        "event_time": time,
        "temperature_2m": celsius,
        "latitude": 40.0,
        "longitude": -3.0,
        "utc_offset_seconds": 0,
        "temperature_unit": "°C",
        "wind_speed_unit": "km/h",
        **fields,
    }


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a readings DataFrame, assigning sequential ids in input order."""
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    return make_dataframe(spark, schemas.STORED_READING_COLUMNS, rows_with_ids)


def make_envelope(row: Mapping) -> str:
    """Serialise a reading as a JSON envelope."""
    event_time = row.get("event_time")
    iso_time = event_time and event_time.isoformat(timespec="minutes")
    measures = {name: row[name] for name in schemas.MEASURES if name in row}
    envelope = {
        **{name: row[name] for name in schemas.STATION_COLUMNS if name in row},
        "current_units": {
            "temperature_2m": row.get("temperature_unit"),
            "wind_speed_10m": row.get("wind_speed_unit"),
        },
        "current": {"time": iso_time, "interval": 900, **measures},
    }
    return json.dumps(envelope)


def make_response_body(time: datetime, celsius: float = 10.0) -> str:
    """Build a weather API response body, which has no city field."""
    row = make_reading(None, time, celsius)
    del row["city"]
    return make_envelope(row)


def call(
    request_id: int, run_at: datetime, location: Mapping, status: int | None, body=None
) -> dict:
    """Build an API call record for the coordinates of `location`."""
    return {
        "request_id": request_id,
        "run_at": run_at,
        "requested_at": run_at + timedelta(milliseconds=request_id),
        "lat": location["lat"],
        "lng": location["lng"],
        "http_status": status,
        "body_text": body,
    }


def make_message(
    offset: int, sent_at: datetime, value: Mapping | bytes | None, **fields
) -> dict:
    """Build a topic message whose payload is a reading's JSON envelope or raw bytes."""
    key = None
    if isinstance(value, Mapping):
        key = value["city"] and value["city"].encode()
        value = make_envelope(value).encode()
    metadata = {"partition_no": 0, "offset_no": offset, "sent_at": sent_at}
    return {**metadata, "msg_key": key, "msg_value": value, **fields}
