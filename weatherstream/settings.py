"""Path and connection settings, with defaults that environment variables can override."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

PREFIX = "WEATHERSTREAM_"
_BOOLEAN_VALUES = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration.

    Each field is read from the environment variable `WEATHERSTREAM_<FIELD>`. Relative paths are
    resolved against `home`. If `kafka_servers` is unset, `topic` names a directory. If
    `jdbc_cities_table` is set, cities are stored in that database table instead of in files.
    """

    home: str = "weather-data"
    city_files: str = "city_files"
    cities_table: str = "cities"
    landing: str = "landing"
    readings_table: str = "weather_readings"

    topic: str = "weather-topic"
    kafka_servers: str = ""
    consumer_group: str = "weather_consumer_group"
    trigger_seconds: int = 10

    jdbc_url: str = "jdbc:postgresql://localhost:5432/weather_db"
    jdbc_table: str = "weather_readings"
    jdbc_cities_table: str = ""
    jdbc_user: str = ""
    jdbc_password: str = field(default="", repr=False)
    jdbc_connections: int = 8

    service_url: str = "https://api.open-meteo.com/v1/forecast"
    service_connections: int = 8
    requests_per_second: float = 8.0

    strict: bool = False

    @classmethod
    def from_env(cls, environment: Mapping[str, str] = os.environ) -> "Settings":
        """Load settings from environment variables, using defaults for any that are unset."""
        overrides = {}
        for setting in fields(cls):
            env_var = PREFIX + setting.name.upper()
            if env_var in environment:
                overrides[setting.name] = _parse_env_value(
                    env_var, environment[env_var], setting.type
                )
        return cls(**overrides)

    def path(self, location: str) -> str:
        """Resolve `location` to an absolute path or URI."""
        if _is_absolute(location):
            return location
        home = self.home if _is_absolute(self.home) else os.path.abspath(self.home)
        return f"{home.rstrip('/')}/{location}"


def _is_absolute(location: str) -> bool:
    return location.startswith("/") or ":/" in location


def _parse_env_value(env_var: str, value: str, field_type: type) -> object:
    try:
        return (
            _BOOLEAN_VALUES[value.lower()] if field_type is bool else field_type(value)
        )
    except (KeyError, ValueError):
        raise ValueError(
            f"{env_var} must be of type {field_type.__name__}, not {value!r}"
        ) from None
