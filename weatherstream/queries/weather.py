"""Weather analytics queries: city summaries, time series, regional aggregates and maps."""

from pyspark.sql import DataFrame, SparkSession

from weatherstream.analytics import (
    city_match,
    city_weather,
    maps,
    nearby_readings,
    regions,
    timelines,
)
from weatherstream.sources.dataset import Dataset


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's 15-minute time series."""
    return timelines.reading_gaps(Dataset(spark, data_dir).readings())


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the service kept returning the same values for a city."""
    return timelines.frozen_feeds(Dataset(spark, data_dir).readings())


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's periods of unchanged weather and the condition that followed."""
    return timelines.condition_spells(Dataset(spark, data_dir).readings())


def rolling_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city's rolling temperature, precipitation and pressure change to each reading."""
    return timelines.trailing_weather(Dataset(spark, data_dir).readings())


def readings_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to 15-minute intervals, filling short gaps."""
    return timelines.resampled_temperature(Dataset(spark, data_dir).readings())


def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather per city and day."""
    return city_weather.daily_summary(Dataset(spark, data_dir).readings())


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest, wettest and windiest cities of each day."""
    return city_weather.daily_extremes(Dataset(spark, data_dir).readings())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures far from the city's baseline for that hour of the day."""
    return city_weather.temperature_anomalies(Dataset(spark, data_dir).readings())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per city and compass direction."""
    return city_weather.wind_rose(Dataset(spark, data_dir).readings())


def readings_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add country, region and population to readings, resolving same-name cities by location."""
    dataset = Dataset(spark, data_dir)
    return city_match.match_readings(dataset.readings(), dataset.cities())


def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily weather by region, by country and overall."""
    dataset = Dataset(spark, data_dir)
    return regions.daily_rollup(dataset.readings(), dataset.cities())


def population_weighted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted temperature and precipitation exposure per country and hour."""
    dataset = Dataset(spark, data_dir)
    return regions.population_weighted(dataset.readings(), dataset.cities())


def coverage_adjusted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean temperature, adjusted for which cities reported."""
    return regions.coverage_adjusted_temperature(Dataset(spark, data_dir).readings())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures inconsistent with simultaneous readings within 50 km."""
    return nearby_readings.disagreements(Dataset(spark, data_dir).readings())


def missing_city_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly temperatures for cities without a reading, using readings within 50 km."""
    dataset = Dataset(spark, data_dir)
    return nearby_readings.estimate_missing_cities(dataset.readings(), dataset.cities())


def weather_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly map layers at three zoom levels."""
    return maps.map_layers(Dataset(spark, data_dir).readings())


def temperature_map_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily temperature maps, filling outward from the cells that have readings."""
    return maps.filled_temperature_map(Dataset(spark, data_dir).readings())


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track areas of precipitation across space and time."""
    return maps.rain_systems(Dataset(spark, data_dir).readings())


def temperature_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate at which temperature falls with elevation, per five-degree cell and day."""
    return maps.lapse_rates(Dataset(spark, data_dir).readings())
