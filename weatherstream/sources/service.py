"""Weather service clients that call the live API or replay recorded calls."""

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from http.client import HTTPException
from itertools import islice
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weatherstream.schemas import CALL_COLUMNS, MEASURES, ddl
from weatherstream.scratch import materialise

HTTP_OK = 200
REQUEST_KEY = ("run_at", "lat", "lng")

# A request id is the call's timestamp in microseconds, followed by a 10-bit connection index.
_MAX_CONNECTIONS = 1 << 10
_CALLS_PER_BATCH = 1_000

# Takes a URL and a timeout in seconds; returns (status, body), both None if there is no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


class WeatherService(Protocol):
    """Interface for fetching the current weather."""

    def call(self, requests: DataFrame) -> DataFrame:
        """Return the call log, including failures, for `requests` (`run_at`, `lat`, `lng`)."""


@dataclass(frozen=True)
class RecordedService:
    """Replays a call log, including its original retries and failures."""

    calls: DataFrame

    def call(self, requests: DataFrame) -> DataFrame:
        """Return the full recorded log, which joins to `requests` on run and coordinates."""
        return self.calls


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return (status, body) for any HTTP response, or (None, None) on timeout or network error."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveService:
    """Calls the service from `connections` Spark tasks that share one rate limit.

    Failed requests go to a retry queue, so they don't block requests for other cities.
    """

    url: str
    connections: int = 8
    requests_per_second: float = 8.0
    timeout_seconds: float = 30.0
    retries: int = 5
    retry_delay_seconds: float = 60.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if (
            not 1 <= self.connections <= _MAX_CONNECTIONS
            or self.requests_per_second <= 0
        ):
            raise ValueError(
                f"need 1 to {_MAX_CONNECTIONS} connections and a positive rate"
            )

    def request_url(self, lat: Decimal, lng: Decimal) -> str:
        """Build the URL that requests all measures for a location in its local time zone."""
        query = {"latitude": lat, "longitude": lng, "current": ",".join(MEASURES)}
        separator = "&" if "?" in self.url else "?"
        return self.url + separator + urlencode({**query, "timezone": "auto"}, safe=",")

    def call(self, requests: DataFrame) -> DataFrame:
        """Return one row per attempt, deduplicating requests by run and coordinates.

        Results are materialised eagerly, so later actions or executor loss don't repeat the calls.
        """
        schema = StructType.fromDDL(ddl(CALL_COLUMNS))
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            places = (place for batch in batches for place in batch.to_pylist())
            attempts = self.attempts(places, TaskContext.get().partitionId())
            while calls := list(islice(attempts, _CALLS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(calls, schema=arrow_schema)

        distinct_df = requests.select(*REQUEST_KEY).dropna().distinct()
        partitioned_df = distinct_df.repartition(self.connections, "lat", "lng")
        return materialise(partitioned_df.mapInArrow(fetch_partition, schema))

    def attempts(self, places: Iterable[dict], connection: int) -> Iterator[dict]:
        """Send one connection's requests at its share of the rate limit, yielding each attempt."""
        interval_seconds = self.connections / self.requests_per_second
        next_request_at = time.monotonic() + connection / self.requests_per_second
        retry_queue: deque[tuple[float, int, dict]] = deque()

        def schedule_requests() -> Iterator[tuple[float, int, dict]]:
            for place in places:
                while retry_queue and retry_queue[0][0] <= time.monotonic():
                    yield retry_queue.popleft()
                yield next_request_at, 0, place
            while retry_queue:
                yield retry_queue.popleft()

        for due_at, failures, place in schedule_requests():
            time.sleep(max(0.0, max(due_at, next_request_at) - time.monotonic()))
            next_request_at = time.monotonic() + interval_seconds
            call = self._attempt(place, connection)
            if not _is_valid_response(call) and failures < self.retries:
                retry_queue.append(
                    (time.monotonic() + self.retry_delay_seconds, failures + 1, place)
                )
            yield call

    def _attempt(self, place: dict, connection: int) -> dict:
        epoch_micros = time.time_ns() // 1_000
        start_time = time.monotonic()
        url = self.request_url(place["lat"], place["lng"])
        status, body = self.transport(url, self.timeout_seconds)
        return {
            **place,
            "request_id": epoch_micros * _MAX_CONNECTIONS + connection,
            "requested_at": epoch_micros,
            "http_status": status,
            "elapsed_ms": int((time.monotonic() - start_time) * 1_000),
            "body_text": body,
        }


def _is_valid_response(call: dict) -> bool:
    try:
        observation_time = json.loads(call["body_text"])["current"]["time"]
    except (ValueError, TypeError, KeyError):
        return False
    return call["http_status"] == HTTP_OK and isinstance(observation_time, str)
