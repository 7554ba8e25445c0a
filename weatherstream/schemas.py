"""Column names, types and string length limits shared by the pipeline stages."""

from collections.abc import Mapping

Columns = Mapping[str, str]

CITY_COLUMNS = {
    "city": "string",
    "lat": "decimal(9,6)",
    "lng": "decimal(9,6)",
    "country": "string",
    "iso2": "string",
    "admin_name": "string",
    "capital": "string",
    "population": "bigint",
    "population_proper": "bigint",
}
CITY_KEY = ("city", "country")

# Maximum string lengths in the cities table, in code points.
CITY_MAX_LENGTHS = {
    "city": 100,
    "country": 50,
    "iso2": 2,
    "admin_name": 100,
    "capital": 20,
}

CITY_LINE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "file_name": "string",
    "line_text": "string",
}

# Measures requested from the weather service, in request and table order.
MEASURES = {
    "temperature_2m": "double",
    "apparent_temperature": "double",
    "relative_humidity_2m": "double",
    "is_day": "int",
    "precipitation": "double",
    "rain": "double",
    "showers": "double",
    "snowfall": "double",
    "weathercode": "int",
    "cloud_cover": "int",
    "pressure_msl": "double",
    "surface_pressure": "double",
    "wind_speed_10m": "double",
    "wind_direction_10m": "int",
    "wind_gusts_10m": "double",
}

# Station metadata: top-level fields of an envelope and leading columns of a reading.
STATION_COLUMNS = {
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "generationtime_ms": "double",
    "utc_offset_seconds": "int",
    "timezone": "string",
    "timezone_abbreviation": "string",
    "elevation": "double",
}

# The two nested objects of an envelope.
ENVELOPE_SECTIONS = {
    "current_units": {"temperature_2m": "string", "wind_speed_10m": "string"},
    "current": {"time": "string", "interval": "int", **MEASURES},
}

READING_COLUMNS = {
    **STATION_COLUMNS,
    "event_time": "timestamp_ntz",
    "interval_sec": "int",
    **MEASURES,
    "temperature_unit": "string",
    "wind_speed_unit": "string",
}
STORED_READING_COLUMNS = {"id": "bigint", **READING_COLUMNS}
OBSERVATION_KEY = ("city", "event_time")

# Maximum string lengths in the readings table, in code points.
READING_MAX_LENGTHS = {
    "city": 255,
    "timezone": 100,
    "timezone_abbreviation": 50,
    "temperature_unit": 20,
    "wind_speed_unit": 20,
}

MESSAGE_POSITION = {
    "partition_no": "int",
    "offset_no": "bigint",
    "sent_at": "timestamp_ntz",
}
MESSAGE_COLUMNS = {**MESSAGE_POSITION, "msg_key": "binary", "msg_value": "binary"}
SENDING_ORDER = ("sent_at", "partition_no", "offset_no")

PUT_COLUMNS = {
    "put_id": "bigint",
    "run_at": "timestamp_ntz",
    "put_at": "timestamp_ntz",
    "object_key": "string",
    "body_text": "string",
}

CALL_COLUMNS = {
    "request_id": "bigint",
    "run_at": "timestamp_ntz",
    "requested_at": "timestamp_ntz",
    "lat": "decimal(9,6)",
    "lng": "decimal(9,6)",
    "http_status": "int",
    "elapsed_ms": "int",
    "body_text": "string",
}


def ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def struct_of(columns: Columns) -> str:
    """Format the columns as a Spark struct type string."""
    return f"struct<{ddl(columns)}>"
