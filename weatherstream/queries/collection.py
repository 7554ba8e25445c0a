"""Queries for the collection pipeline: weather service to landing zone to topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get_json_object, lit

from weatherstream.analytics import operations
from weatherstream.chain import run_pipeline
from weatherstream.functions.clock import from_micros, hour_start, timestamp_ntz_literal
from weatherstream.functions.object_keys import parse_key
from weatherstream.plans import archives, lookups, publishing
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.sources.dataset import Dataset
from weatherstream.sources.landing import get_current_objects

# The recorded puts are split into two loads at the end of daylight saving time.
SECOND_LOAD_FROM = datetime(2025, 10, 26, 1)


def weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's response per recorded run, before same-name cities collide on a key."""
    dataset = Dataset(spark, data_dir)
    return lookups.extract_successful_lookups(dataset.service().calls, dataset.cities())


def weather_fetch_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch weather for every city and recorded run, land it, and return the landed objects."""
    dataset = Dataset(spark, data_dir)
    runner = create_sandbox(spark, "fetch").collection
    runner.fetch(dataset.cities(), dataset.service(), dataset.runs())
    return runner.landing.objects(spark).select(
        "object_key",
        get_json_object("body_text", "$.city").alias("city"),
        from_micros(col("load_no")).alias("run_at"),
        col("put_id").alias("request_id"),
        "body_text",
    )


def weather_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed city lookups in each run, with their cause."""
    dataset = Dataset(spark, data_dir)
    return lookups.filter_failed_lookups(
        lookups.run_lookups(dataset.cities(), dataset.service(), dataset.runs())
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed object is publishable and whether its key matches its content."""
    return publishing.audit_objects(
        get_current_objects(Dataset(spark, data_dir).puts())
    )


def landing_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current object for every entry in the recorded key lists."""
    puts = Dataset(spark, data_dir).puts()
    sandbox = create_sandbox(spark, "publish")
    return publishing.publish(
        puts.select("put_id", "run_at", "object_key"),
        get_current_objects(puts),
        sandbox.topic,
        sandbox.quarantine(publishing.REJECTED_OBJECTS),
    )


def collection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, land and publish every recorded run, and return the counts per run."""
    dataset = Dataset(spark, data_dir)
    return create_sandbox(spark, "cycle").collection.cycle(
        dataset.cities(), dataset.service(), dataset.runs()
    )


def city_files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the city files and recorded calls, and aggregate readings hourly."""
    dataset = Dataset(spark, data_dir)
    sandbox = create_sandbox(spark, "chain")
    sandbox.cities.append(dataset.cities())
    run_pipeline(
        sandbox, dataset.city_lines, dataset.service(), dataset.runs(), "recorded"
    )
    return (
        sandbox.readings.read(spark)
        .groupBy(hour_start(col("event_time")).alias("time"))
        .agg(
            count("*").alias("readings"),
            avg("temperature_2m").alias("temp"),
            F.sum("precipitation").alias("rain_intensity"),
        )
    )


def landing_put_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded puts to a landing zone in two loads and return its current objects."""
    puts = Dataset(spark, data_dir).puts()
    landing = create_sandbox(spark, "landing").landing
    in_first_load = col("put_at") < timestamp_ntz_literal(SECOND_LOAD_FROM)
    for load_no, predicate in enumerate([in_first_load, ~in_first_load], start=1):
        landing.put(puts.filter(predicate).withColumn("load_no", lit(load_no)))
    city_key, ts_key = parse_key(col("object_key"))
    return landing.objects(spark).select(
        "object_key",
        city_key.alias("city_key"),
        ts_key.alias("ts_key"),
        "put_id",
        "body_text",
    )


def landing_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed objects into a few files per day and return the archive inventory."""
    archive = create_sandbox(spark, "landing-archive").table(archives.OBJECT_ARCHIVE)
    archives.write_daily_partitions(
        get_current_objects(Dataset(spark, data_dir).puts()), archive
    )
    return archives.object_inventory(archive.read(spark))


def landing_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing keys where a same-name city or a repeated hour overwrote an observation."""
    return operations.find_overwrite_losses(Dataset(spark, data_dir).puts())


def collection_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calls, failures, retries and response times per run."""
    return operations.summarise_runs(Dataset(spark, data_dir).calls())
