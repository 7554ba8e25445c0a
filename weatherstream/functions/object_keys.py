"""Build and parse landing object keys: `landing/{city}/{local time}.json`."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, replace, when

_KEY_PATTERN = r"(?s)\Alanding/(.+)/([^/]+)\.json\z"


def object_key(city: Column, observed_time: Column) -> Column:
    """Build the object key for a city's document, replacing colons in the time with hyphens."""
    time_segment = replace(observed_time, lit(":"), lit("-"))
    return concat(lit("landing/"), city, lit("/"), time_segment, lit(".json"))


def parse_key(key: Column) -> tuple[Column, Column]:
    """Extract the city and time from a key. Both are null if the key format does not match."""
    matches = key.rlike(_KEY_PATTERN)
    city, time = (
        when(matches, regexp_extract(key, _KEY_PATTERN, group)) for group in (1, 2)
    )
    return city, time


def parse_key_date(key: Column) -> Column:
    """Return the date prefix of the key's last path segment, or null if there is none."""
    return regexp_extract(key, r"/((?!0000)\d{4}-\d\d-\d\d)[^/]*\z", 1).try_cast("date")
