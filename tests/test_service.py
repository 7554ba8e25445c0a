"""Tests for the live service, using a fake HTTP transport and a fake clock."""

import io
import itertools
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from tests import builders
from tests.comparison import to_sorted_tuples
from weatherstream.plans.lookups import run_lookups, build_runs
from weatherstream.schemas import MEASURES
from weatherstream.sources import service
from weatherstream.sources.service import LiveService

URL = "https://weather.invalid/forecast"
OK_RESPONSE = (200, builders.make_response_body(builders.NOON))


class FakeClock:
    """Fake `time` module whose `sleep` advances the clock without blocking."""

    now = 0.0

    def monotonic(self):
        return self.now

    def time_ns(self):
        return int(self.now * 1e9)

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def calls_made(monkeypatch):
    """Return a helper that lists (time in seconds, latitude) per call on one of two connections."""
    monkeypatch.setattr(service, "time", FakeClock())

    def record_calls(num_locations, responses):
        responses = iter(responses)
        live_service = LiveService(
            URL, 2, requests_per_second=4, transport=lambda *_: next(responses)
        )
        calls = live_service.attempts(
            [{"lat": lat, "lng": 0} for lat in range(num_locations)], connection=0
        )
        return [(call["requested_at"] / 1e6, call["lat"]) for call in calls]

    return record_calls


def test_request_url_includes_coordinates_measures_and_timezone():
    url = LiveService(URL).request_url(
        builders.make_coordinate(40.5), builders.make_coordinate(-3)
    )
    assert parse_qs(urlsplit(url).query) == {
        "latitude": ["40.500000"],
        "longitude": ["-3.000000"],
        "current": [",".join(MEASURES)],
        "timezone": ["auto"],
    }


def test_rate_limit_is_split_across_connections(calls_made):
    assert calls_made(3, itertools.repeat(OK_RESPONSE)) == [(0, 0), (0.5, 1), (1, 2)]


def test_lookup_is_retried_five_times_at_one_minute_intervals(calls_made):
    failures = itertools.cycle(
        [(None, None), (429, "slow down"), (200, "<html>"), (200, "[]")]
    )
    assert calls_made(1, failures) == [(60 * attempt, 0) for attempt in range(6)]


def test_pending_retry_does_not_block_other_cities(calls_made):
    assert calls_made(2, [(500, ""), OK_RESPONSE, OK_RESPONSE]) == [
        (0, 0),
        (0.5, 1),
        (60, 0),
    ]


@pytest.mark.parametrize(
    ("error", "outcome"),
    [
        (TimeoutError(), (None, None)),
        (HTTPError(URL, 429, "", None, io.BytesIO(b"slow down")), (429, "slow down")),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, error, outcome):
    def raise_error(*_, **__):
        raise error

    monkeypatch.setattr(service, "urlopen", raise_error)
    assert service.http_get(URL, timeout=1) == outcome


def test_lookups_run_in_spark_tasks(spark):
    def fake_transport(url, timeout):
        return (None, None) if "latitude=2." in url else OK_RESPONSE

    city_latitudes = {"Fine": 1, "Twin": 1, "Mute": 2, "Lost": None}
    cities_df = builders.cities(
        spark, *[builders.city(name, lat, 0) for name, lat in city_latitudes.items()]
    )
    live_service = LiveService(
        URL,
        2,
        requests_per_second=1000,
        retry_delay_seconds=0,
        transport=fake_transport,
    )
    outcomes_df = run_lookups(
        cities_df, live_service, build_runs(spark, [builders.NOON])
    )
    assert to_sorted_tuples(outcomes_df.select("city", "calls", "cause")) == [
        ("Fine", 1, None),
        ("Lost", 0, "no_coordinates"),
        ("Mute", 6, "timeout"),
        ("Twin", 1, None),
    ]
