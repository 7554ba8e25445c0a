"""Implementations of the CLI commands, each run against a deployment."""

import hashlib
import inspect
import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weatherstream.analytics import (
    city_match,
    city_weather,
    geography,
    maps,
    nearby_readings,
    operations,
    panels,
    quality,
    regions,
    repeats,
    sketches,
    timelines,
)
from weatherstream.chain import run_pipeline
from weatherstream.deployment import Deployment
from weatherstream.errors import NoModel
from weatherstream.functions.clock import (
    current_quarter_hour,
    utc_now,
    timestamp_ntz_literal,
)
from weatherstream.models.next_hour import FORECASTERS, LOOK_BACK
from weatherstream.models.training import is_fitted
from weatherstream.plans import archives
from weatherstream.plans import readings as upkeep
from weatherstream.plans.cities import load_new_cities, refresh_cities
from weatherstream.plans.dashboard import refresh as refresh_panels
from weatherstream.plans.dashboard import refresh_from_database
from weatherstream.plans.hourly_rollup import HOURLY_ROLLUP
from weatherstream.plans.lookups import build_runs
from weatherstream.queries.catalogue import all_queries
from weatherstream.sources import files
from weatherstream.sources.city_files import read_lines
from weatherstream.sources.landing import read_object_files
from weatherstream.sources.service import RecordedService, WeatherService
from weatherstream.streaming import (
    alerts,
    closed_hours,
    live_panels,
    merges,
    rain_events,
)

Times = Sequence[datetime] | None

SINKS = ("table", "table-without-repeats", "database")

# Streaming jobs whose only input is the topic, each paired with its output table.
_TOPIC_JOBS = {
    "hourly_chart": (live_panels.hourly_chart, live_panels.HOURLY_CHART),
    "sliding_gauge": (live_panels.sliding_gauge, live_panels.SLIDING_GAUGE),
    "conditions_pie": (live_panels.conditions_pie, live_panels.CONDITIONS_PIE),
    "current_weather": (live_panels.current_weather, live_panels.CURRENT_WEATHER),
    "rain_events": (rain_events.track_events, rain_events.RAIN_EVENTS),
    "band_changes": (alerts.band_changes, alerts.BAND_CHANGES),
    "hourly_rollup": (merges.hourly_rollup, HOURLY_ROLLUP),
    "keyed_readings": (merges.keyed_readings, upkeep.KEYED_READINGS),
}
LIVE_JOBS = (*_TOPIC_JOBS, "country_weather", "closed_hours", "silences")

# Input tables are passed to each report based on its parameter names.
REPORTS = {
    function.__name__: function
    for function in (
        panels.records_per_day,
        panels.temp_rain_per_hour,
        panels.avg_temp_last_hour,
        panels.conditions_last_day,
        panels.temperature_bands,
        panels.temp_rain_per_utc_hour,
        panels.current_conditions,
        panels.conditions_history,
        quality.normalised,
        quality.measure_profile,
        quality.coverage,
        quality.name_conflicts,
        repeats.revisions,
        repeats.chart_bias,
        upkeep.impossible_values,
        upkeep.without_repeats,
        operations.lag_report,
        operations.schema_drift,
        sketches.hot_keys,
        sketches.measure_quantiles,
        timelines.reading_gaps,
        timelines.frozen_feeds,
        timelines.condition_spells,
        timelines.trailing_weather,
        timelines.resampled_temperature,
        city_weather.daily_summary,
        city_weather.daily_extremes,
        city_weather.temperature_anomalies,
        city_weather.wind_rose,
        city_match.match_readings,
        regions.daily_rollup,
        regions.population_weighted,
        regions.coverage_adjusted_temperature,
        geography.nearest_cities,
        geography.agglomerations,
        nearby_readings.disagreements,
        nearby_readings.estimate_missing_cities,
        maps.map_layers,
        maps.filled_temperature_map,
        maps.rain_systems,
        maps.lapse_rates,
    )
}
# Lookback windows for the reports that only need recent data.
_REPORT_SPANS = {
    "avg_temp_last_hour": panels.GAUGE_SPAN,
    "conditions_last_day": panels.PIE_SPAN,
}


def load_cities(spark: SparkSession, site: Deployment, refresh: bool) -> None:
    """Load the downloaded city files into the cities table."""
    if refresh and site.settings.jdbc_cities_table:
        raise ValueError("cities in a database are only added, never refreshed")
    load = refresh_cities if refresh else load_new_cities
    load(
        read_lines(spark, site.city_files),
        site.cities,
        site.rejected_lines,
        site.settings.strict,
    )


def fetch(
    spark: SparkSession, site: Deployment, run_at: Times, replay: str | None
) -> None:
    """Fetch the weather for every city and write the responses to the landing area."""
    run_times = _resolve_run_times(run_at)
    service = _create_service(spark, site, run_times, replay)
    site.collection.fetch(
        site.cities.read(spark), service, build_runs(spark, run_times)
    )


def publish(spark: SparkSession, site: Deployment, run_at: Times) -> None:
    """Publish previously landed responses to the topic."""
    site.collection.publish(build_runs(spark, _resolve_run_times(run_at)))


def cycle(
    spark: SparkSession, site: Deployment, run_at: Times, replay: str | None
) -> None:
    """Fetch and publish weather data. Intended to be scheduled every 15 minutes."""
    run_times = _resolve_run_times(run_at)
    service = _create_service(spark, site, run_times, replay)
    site.collection.cycle(
        site.cities.read(spark), service, build_runs(spark, run_times)
    ).show(len(run_times))


def consume(spark: SparkSession, site: Deployment, into: str, drain: bool) -> None:
    """Decode messages from the topic and write the readings to the selected sink."""
    checkpoint = site.progress(
        "database" if into == "database" else "readings", not drain
    )
    consumer = site.consumer(site.topic.stream(spark), checkpoint)
    if into == "database":
        streaming_query = consumer.append_to_database(site.database)
    elif into == "table-without-repeats":
        streaming_query = consumer.append_new_to(site.readings)
    else:
        streaming_query = consumer.append_to(site.readings)
    streaming_query.awaitTermination()


def dashboard(
    spark: SparkSession, site: Deployment, as_of: datetime | None, from_database: bool
) -> None:
    """Refresh the tables behind the four dashboard panels."""
    if from_database:
        refresh_from_database(spark, site.database, site.dashboard, as_of)
    else:
        refresh_panels(site.readings.read(spark), site.dashboard, as_of)


def chain(
    spark: SparkSession, site: Deployment, run_at: Times, replay: str | None
) -> None:
    """Run the pipeline end to end, skipping stages already completed for these run times."""
    run_times = _resolve_run_times(run_at)
    run_id = f"{run_times[0]:%Y-%m-%dT%H-%M}-{hashlib.sha256(str(run_times).encode()).hexdigest()[:8]}"
    read_city_lines = partial(read_lines, spark, site.city_files)
    service = _create_service(spark, site, run_times, replay)
    executed_stages = run_pipeline(
        site, read_city_lines, service, build_runs(spark, run_times), run_id
    )
    print("stages run:", ", ".join(executed_stages) or "none")


def live(spark: SparkSession, site: Deployment, job: str, drain: bool) -> None:
    """Run a streaming job that updates a live table or an alert table from the topic."""
    messages = site.topic.stream(spark)
    checkpoint = site.progress(job, not drain)
    if job == "closed_hours":
        closed_table = site.table(closed_hours.CLOSED_HOURS)
        late_table = site.table(closed_hours.LATE_MESSAGES)
        topic_ends = site.topic.watch_ends(spark)
        streaming_query = closed_hours.close_hours(
            messages, closed_table, late_table, checkpoint, topic_ends
        )
    elif job == "silences":
        table = site.table(alerts.SILENCES)
        topic_ends = site.topic.watch_ends(spark)
        streaming_query = alerts.silent_keys(messages, table, checkpoint, topic_ends)
    elif job == "country_weather":
        read_cities = partial(site.cities.read, spark)
        table = site.table(live_panels.COUNTRY_WEATHER)
        streaming_query = live_panels.country_weather(
            messages, read_cities, table, checkpoint
        )
    else:
        start_job, table_spec = _TOPIC_JOBS[job]
        streaming_query = start_job(messages, site.table(table_spec), checkpoint)
    streaming_query.awaitTermination()


def report(
    spark: SparkSession,
    site: Deployment,
    name: str,
    as_of: datetime | None,
    from_database: bool,
    output: str | None,
) -> None:
    """Run a report against the deployment's tables."""
    since = (
        (as_of or utc_now()) - _REPORT_SPANS[name] if name in _REPORT_SPANS else None
    )
    input_loaders = {
        "readings": lambda: _load_readings(spark, site, from_database, since),
        "cities": lambda: site.cities.read(spark),
        "messages": lambda: site.topic.read(spark),
        "as_of": lambda: as_of,
    }
    required_inputs = input_loaders.keys() & inspect.signature(REPORTS[name]).parameters
    _show_or_write(
        REPORTS[name](**{param: input_loaders[param]() for param in required_inputs}),
        output,
    )


def train(
    spark: SparkSession, site: Deployment, model: str, as_of: datetime | None
) -> None:
    """Train a next-hour model on the stored readings and mark it as the current version."""
    forecaster = FORECASTERS[model]
    model_dir = site.models(model)
    history = forecaster.history(_load_readings(spark, site))
    version = uuid.uuid4().hex
    forecaster.train(history, as_of or current_quarter_hour(), f"{model_dir}/{version}")
    if not is_fitted(spark, f"{model_dir}/{version}"):
        raise NoModel(f"there are no readings to learn the {model} model from")
    files.write_text(spark, f"{model_dir}/current", version)


def predict(
    spark: SparkSession,
    site: Deployment,
    model: str,
    as_of: datetime | None,
    output: str | None,
) -> None:
    """Forecast one hour ahead from this quarter hour's readings, using the current model."""
    model_dir = site.models(model)
    start = as_of or current_quarter_hour()
    version = files.read_text(spark, f"{model_dir}/current")
    if not version:
        raise NoModel(f"the {model} model has not been trained")
    readings = _load_readings(spark, site, since=start - LOOK_BACK)
    _show_or_write(
        FORECASTERS[model].predict_from(readings, start, f"{model_dir}/{version}"),
        output,
    )


def backfill(spark: SparkSession, site: Deployment, days: Sequence[date]) -> None:
    """Backfill readings that were landed but never arrived through the topic."""
    quarantine = site.quarantine(upkeep.UNUSABLE_OBJECTS)
    added_readings = upkeep.backfill(
        site.landing.objects(spark, days), site.readings, quarantine
    )
    print("readings added:", added_readings.count())


def compact(spark: SparkSession, site: Deployment, days: Sequence[date]) -> None:
    """Compact completed daily partitions of the landing area and the readings table."""
    site.landing.drop_replaced(spark, days)
    upkeep.compact_days(spark, site.readings, days)


def archive(spark: SparkSession, site: Deployment, days: Sequence[date]) -> None:
    """Copy daily partitions of the landing area and the readings table to their archives."""
    readings = upkeep.with_ids(site.readings.read_partitions(spark, days))
    archives.write_daily_partitions(readings, site.table(archives.CONSUMED_ARCHIVE))
    archives.write_daily_partitions(
        site.landing.objects(spark, days), site.table(archives.OBJECT_ARCHIVE)
    )


def import_bucket(spark: SparkSession, site: Deployment, bucket: str) -> None:
    """Import a bucket with one JSON file per key as load 0, which precedes every run."""
    site.landing.put(read_object_files(spark, bucket).withColumn("load_no", lit(0)))


def query(
    spark: SparkSession, _: Deployment, name: str, data_dir: str, output: str | None
) -> None:
    """Run a job or report on a recorded dataset without touching the deployment."""
    _show_or_write(all_queries()[name](spark, data_dir), output)


def _resolve_run_times(run_at: Times) -> list[datetime]:
    return sorted(set(run_at or [current_quarter_hour()]))


def _create_service(
    spark: SparkSession,
    site: Deployment,
    run_times: Sequence[datetime],
    replay: str | None,
) -> WeatherService:
    if replay is None:
        return site.service
    run_filter = col("run_at").isin(
        [timestamp_ntz_literal(run_time) for run_time in run_times]
    )
    return RecordedService(spark.read.parquet(replay).filter(run_filter))


def _load_readings(
    spark: SparkSession,
    site: Deployment,
    from_database: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    if from_database:
        return site.database.read(spark, since)
    table = site.readings
    return upkeep.with_ids(
        table.read_from(spark, since.date()) if since else table.read(spark)
    )


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=40)
    else:
        df.write.parquet(output)
