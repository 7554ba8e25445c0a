"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `window` and `to_timestamp` convert through the session time zone, which
shifts wall-clock times that fall in a gap such as a DST transition. These expressions only add
and subtract intervals, so their results are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, when

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# A midnight earlier than any real date, so offsets are positive and truncation rounds down.
_EPOCH = "0000-01-01 00:00:00"
_LOCAL_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def current_quarter_hour() -> datetime:
    """Return the start of the current UTC quarter hour, which identifies its collection run."""
    now = utc_now()
    return now.replace(minute=now.minute - now.minute % 15, second=0, microsecond=0)


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    return lit(seconds).cast("interval second")


def to_seconds(timestamp: Column) -> Column:
    """Return whole seconds since `_EPOCH`, for ordering and computing differences."""
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Return microseconds since `_EPOCH`."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since `_EPOCH` to a timestamp. Inverse of `to_micros`."""
    return timestamp_ntz_literal(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`."""
    return call_function("div", to_seconds(timestamp), lit(period_seconds))


def ceil_period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after `timestamp`."""
    return period_index(timestamp - expr("INTERVAL 1 MICROSECOND"), period_seconds) + 1


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_ntz_literal(_EPOCH) + seconds_interval(index * period_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def day_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def utc_time() -> Column:
    """Convert a reading's local `event_time` to UTC using its stored offset."""
    return col("event_time") - seconds_interval(col("utc_offset_seconds"))


def parse_local_minute(text: Column) -> Column:
    """Parse `text` strictly as `yyyy-MM-ddTHH:mm`, returning null if it is invalid."""
    return when(text.rlike(_LOCAL_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))
