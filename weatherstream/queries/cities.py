"""Queries for city ingestion, validation and geospatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from weatherstream.analytics import geography, quality
from weatherstream.plans.cities import validate_lines, load_new_cities, refresh_cities
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.schemas import CITY_COLUMNS
from weatherstream.sources.city_files import parse_lines
from weatherstream.sources.dataset import Dataset


def cities_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the city files with typed columns, to preview a load."""
    records = parse_lines(Dataset(spark, data_dir).city_lines())
    return records.filter("reason IS NULL").select("file_id", "line_no", *CITY_COLUMNS)


def cities_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cities from the downloaded files into a copy of the cities table."""
    dataset = Dataset(spark, data_dir)
    sandbox = create_sandbox(spark, "cities-ingest")
    sandbox.cities.append(dataset.cities())
    load_new_cities(dataset.city_lines(), sandbox.cities, sandbox.rejected_lines)
    return sandbox.cities.read(spark)


def cities_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest files into a copy of the cities table and report the changes per row."""
    dataset = Dataset(spark, data_dir)
    sandbox = create_sandbox(spark, "cities-refresh")
    sandbox.cities.append(dataset.cities())
    return refresh_cities(dataset.city_lines(), sandbox.cities, sandbox.rejected_lines)


def city_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine city file lines that fail validation and return them with the reason."""
    quarantine = create_sandbox(spark, "city-file-check").rejected_lines
    validate_lines(Dataset(spark, data_dir).city_lines(), quarantine)
    return quarantine.read(spark).select("file_id", "line_no", "reason", "line_text")


def city_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose name has a duplicate or a spelling variant in the table."""
    return quality.name_conflicts(Dataset(spark, data_dir).cities())


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours, as fallbacks for a failed lookup."""
    return geography.nearest_cities(Dataset(spark, data_dir).cities())


def city_agglomerations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cities linked within 10 km, labelled by their largest city."""
    return geography.agglomerations(Dataset(spark, data_dir).cities())
