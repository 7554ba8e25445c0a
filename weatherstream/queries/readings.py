"""Maintenance and data quality queries for the readings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherstream.analytics import quality, repeats, sketches
from weatherstream.functions.clock import timestamp_ntz_literal
from weatherstream.plans import archives, hourly_rollup
from weatherstream.plans import readings as upkeep
from weatherstream.plans.merging import IncrementId
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.sources.dataset import Dataset
from weatherstream.sources.landing import get_current_objects

# Cutoff for jobs that process the recorded topic in two increments.
SECOND_INCREMENT_FROM = datetime(2025, 10, 27)


def readings_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into clean and quarantine tables and return the out-of-range values."""
    sandbox = create_sandbox(spark, "range-check")
    clean_table = sandbox.table(upkeep.CLEAN_READINGS)
    quarantine = sandbox.quarantine(upkeep.IMPOSSIBLE_READINGS)
    upkeep.quarantine_out_of_range(
        Dataset(spark, data_dir).readings(), clean_table, quarantine
    )
    return upkeep.impossible_values(quarantine.read(spark))


def readings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a readings table without the duplicates caused by retries and replays."""
    deduped_table = create_sandbox(spark, "dedupe").table(upkeep.UNIQUE_READINGS)
    deduped_table.replace(upkeep.without_repeats(Dataset(spark, data_dir).readings()))
    return deduped_table.read(spark)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations stored with conflicting values, which deduplication would hide."""
    return repeats.revisions(Dataset(spark, data_dir).readings())


def readings_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all readings to UTC and metric units."""
    return quality.normalised(Dataset(spark, data_dir).readings())


def readings_archive_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings to a date-partitioned table and return its inventory."""
    archive = create_sandbox(spark, "readings-archive").table(archives.READINGS_ARCHIVE)
    archives.write_daily_partitions(Dataset(spark, data_dir).readings(), archive)
    return archives.readings_inventory(archive.read(spark))


def landing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the readings table with missing readings from the landing area."""
    dataset = Dataset(spark, data_dir)
    sandbox = create_sandbox(spark, "backfill")
    upkeep.import_readings(dataset.readings(), sandbox.readings)
    quarantine = sandbox.quarantine(upkeep.UNUSABLE_OBJECTS)
    return upkeep.backfill(
        get_current_objects(dataset.puts()), sandbox.readings, quarantine
    )


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into a table keyed by city and time and report each row's outcome."""
    dataset = Dataset(spark, data_dir)
    target = create_sandbox(spark, "upsert").table(upkeep.KEYED_READINGS)
    upkeep.build_keyed_table(dataset.readings(), target)
    return upkeep.merge_messages(dataset.messages(), target)


def hourly_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by city and hour, then merge topic messages in two increments."""
    dataset = Dataset(spark, data_dir)
    rollup = create_sandbox(spark, "rollup").table(hourly_rollup.HOURLY_ROLLUP)
    hourly_rollup.bootstrap_rollup(dataset.readings(), rollup)
    before_cutoff = col("sent_at") < timestamp_ntz_literal(SECOND_INCREMENT_FROM)
    hourly_rollup.add_messages(
        dataset.messages().filter(before_cutoff), rollup, IncrementId("topic", 1)
    )
    hourly_rollup.add_messages(
        dataset.messages().filter(~before_cutoff), rollup, IncrementId("topic", 2)
    )
    return rollup.read(spark).select(*hourly_rollup.METRIC_COLUMNS)


def readings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, range, mean and cardinality of each measure per day."""
    return quality.measure_profile(Dataset(spark, data_dir).readings())


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the cities seen so far reported in each 15-minute interval."""
    return quality.coverage(Dataset(spark, data_dir).readings())


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct cities per day and week."""
    sketch_table = create_sandbox(spark, "sketches").table(sketches.DAILY_SKETCHES)
    sketch_table.replace(
        sketches.build_daily_sketches(Dataset(spark, data_dir).readings())
    )
    return sketches.estimate_distinct_counts(sketch_table.read(spark))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of temperature, humidity, pressure and wind."""
    return sketches.measure_quantiles(Dataset(spark, data_dir).readings())
