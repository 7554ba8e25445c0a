"""Queries that train models on the stored readings, save them, and reload them for inference."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weatherstream.models import conditions, next_hour, outliers, weather_types
from weatherstream.queries.sandbox import create_sandbox
from weatherstream.scratch import scratch_folder
from weatherstream.sources.dataset import Dataset

# Models are trained on readings before this cutoff and applied to the rest.
CUT_OFF = datetime(2025, 10, 25)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's one-hour-ahead temperature forecast alongside the actual value."""
    readings = Dataset(spark, data_dir).readings()
    model_path = scratch_folder(spark, "forecast-model")
    return next_hour.FORECASTERS["temperature"].backtest(readings, CUT_OFF, model_path)


def rain_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's one-hour-ahead precipitation probability alongside the actual outcome."""
    readings = Dataset(spark, data_dir).readings()
    model_path = scratch_folder(spark, "rain-model")
    return next_hour.FORECASTERS["rain"].backtest(readings, CUT_OFF, model_path)


def condition_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the weather condition from the other measures for readings with an unknown code."""
    readings = Dataset(spark, data_dir).readings()
    model_path = scratch_folder(spark, "condition-model")
    conditions.train(readings, CUT_OFF, model_path)
    return conditions.predict(
        readings.filter(~conditions.in_training_set(CUT_OFF)), model_path
    )


def city_weather_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four types by temperature, variability, humidity and precipitation."""
    climates = weather_types.city_climates(Dataset(spark, data_dir).readings())
    centroids_table = create_sandbox(spark, "weather-types").table(
        weather_types.CENTRES
    )
    return weather_types.assign_types(climates, centroids_table)


def reading_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multivariate outlier score and the likely fault for each reading."""
    readings = Dataset(spark, data_dir).readings()
    model_table = create_sandbox(spark, "outliers").table(outliers.MODEL)
    model = outliers.fit(readings)
    if not model.is_empty:
        model.save(spark, model_table)
        model = outliers.UsualMeasures.load(spark, model_table)
    return outliers.score(readings, model)
