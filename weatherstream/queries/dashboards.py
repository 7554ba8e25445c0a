"""Dashboard charts over the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weatherstream.analytics import panels, repeats
from weatherstream.plans import dashboard
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.sources.dataset import Dataset

# End of the recorded readings, used in place of the current time.
AS_OF = datetime(2025, 10, 26, 12)


def records_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings per local day for the area chart."""
    return panels.records_per_day(Dataset(spark, data_dir).readings())


def temp_rain_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and total precipitation per local hour for the combo chart."""
    return panels.temp_rain_per_hour(Dataset(spark, data_dir).readings())


def avg_temp_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature over the last hour for the gauge."""
    return panels.avg_temp_last_hour(Dataset(spark, data_dir).readings(), AS_OF)


def conditions_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings from the last 24 hours by weather condition for the pie chart."""
    return panels.conditions_last_day(Dataset(spark, data_dir).readings(), AS_OF)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four panels from a single scan of the readings and return their union."""
    folder = create_sandbox(spark, "dashboard").dashboard
    dashboard.refresh(Dataset(spark, data_dir).readings(), folder, AS_OF)
    return dashboard.read_stacked(spark, folder)


def temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and cities per day in the gauge's Cold, Moderate and Hot bands."""
    return panels.temperature_bands(Dataset(spark, data_dir).readings())


def temp_rain_per_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly chart in UTC, deduplicated and with all cities weighted equally."""
    return panels.temp_rain_per_utc_hour(Dataset(spark, data_dir).readings())


def dashboard_repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly chart with and without duplicates to show the bias they introduce."""
    return repeats.chart_bias(Dataset(spark, data_dir).readings())


def current_city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather for every city in the cities table, with a staleness flag."""
    dataset = Dataset(spark, data_dir)
    return panels.current_conditions(dataset.cities(), dataset.readings(), AS_OF)


def conditions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of the conditions pie chart over the full history."""
    return panels.conditions_history(Dataset(spark, data_dir).readings())
