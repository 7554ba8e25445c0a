"""Look up the weather for every city and join the service calls back to their cities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    max_by,
    when,
)

from weatherstream.functions.clock import timestamp_ntz_literal
from weatherstream.functions.evaluation import evaluate_once
from weatherstream.functions.json_text import set_field, get_string_field
from weatherstream.functions.object_keys import object_key
from weatherstream.operators.dedupe import keep_first
from weatherstream.operators.joins import salted_join
from weatherstream.schemas import CITY_KEY
from weatherstream.sources.service import HTTP_OK, REQUEST_KEY, WeatherService


def build_runs(spark: SparkSession, start_times: Sequence[datetime]) -> DataFrame:
    """Return one `run_at` row per distinct UTC timestamp in `start_times`."""
    run_times = array(*[timestamp_ntz_literal(time) for time in set(start_times)])
    return spark.range(0, 1, 1, 1).select(explode(run_times).alias("run_at"))


def plan_requests(cities: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one request per city for each of the distinct `runs`.

    Run timestamps are collected into a single array; a year of runs takes 280 kB.
    """
    run_times = runs.agg(collect_list("run_at")).scalar()
    return cities.select(*CITY_KEY, "lat", "lng", run_times.alias("run_at")).withColumn(
        "run_at", explode("run_at")
    )


def run_lookups(
    cities: DataFrame, service: WeatherService, runs: DataFrame
) -> DataFrame:
    """Call `service` for every city in each of `runs` and return the lookup results.

    A successful lookup has the `request_id` of its first valid response, that response with the
    city name added as `body_text`, and its `object_key`. A failed lookup has a `cause`.
    """
    requests = plan_requests(cities, runs)
    call_summary = _summarise_calls_by_location(service.call(requests))
    cause = (
        when(col("observed_time").isNotNull(), None)
        .when(col("lat").isNull() | col("lng").isNull(), "no_coordinates")
        .when(col("calls").isNull(), "not_called")
        .when(col("last_status").isNull(), "timeout")
        .when(col("last_status") == HTTP_OK, "bad_body")
        .otherwise("http_error")
    )
    locations = cities.select("lat", "lng")
    return salted_join(
        requests, call_summary, REQUEST_KEY, CITY_KEY, "left", locations
    ).select(
        "run_at",
        *CITY_KEY,
        coalesce("calls", lit(0)).alias("calls"),
        "last_status",
        cause.alias("cause"),
        *_response_columns(),
    )


def extract_successful_lookups(calls: DataFrame, cities: DataFrame) -> DataFrame:
    """Extract successful lookups for `cities` from a log of `calls`, without planning requests."""
    successful = salted_join(
        cities, _first_successful_calls(calls), ["lat", "lng"], CITY_KEY
    )
    return successful.select("run_at", *CITY_KEY, *_response_columns())


def filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups that received a valid weather response."""
    successful = lookups.filter(col("cause").isNull())
    return successful.select(
        "run_at", *CITY_KEY, "request_id", "object_key", "body_text"
    )


def filter_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups that received no valid weather response."""
    failed = lookups.filter(col("cause").isNotNull())
    return failed.select("run_at", *CITY_KEY, "calls", "last_status", "cause")


def _summarise_calls_by_location(calls: DataFrame) -> DataFrame:
    """Return the call count, last HTTP status and first valid response per run and location."""
    # The distinct count needs two shuffles; aggregate separately to keep the bodies out of them.
    attempts = calls.groupBy(*REQUEST_KEY).agg(
        count_distinct("request_id").alias("calls"),
        max_by("http_status", "request_id").alias("last_status"),
    )
    return attempts.join(
        _first_successful_calls(calls).hint("merge"), list(REQUEST_KEY), "left"
    )


def _first_successful_calls(calls: DataFrame) -> DataFrame:
    observed_time = evaluate_once(
        get_string_field(col("body_text"), "current", "time")
    ).alias("observed_time")
    ok_calls = calls.filter(col("http_status") == HTTP_OK)
    responses = ok_calls.select(*REQUEST_KEY, "request_id", "body_text", observed_time)
    return keep_first(
        responses.dropna(subset="observed_time"), REQUEST_KEY, ["request_id"]
    )


def _response_columns() -> list[Column]:
    return [
        col("request_id"),
        object_key(col("city"), col("observed_time")).alias("object_key"),
        set_field(col("body_text"), "city", col("city")).alias("body_text"),
    ]
