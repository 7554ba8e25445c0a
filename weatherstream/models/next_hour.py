"""Predict each city's temperature and probability of precipitation one hour ahead.

Both models train on readings whose label was known before a cut-off, and their features only
look backward. Without training data, they fall back to a persistence (no change) forecast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lit, log1p, sin, when

from weatherstream.analytics.observations import deduplicate_by_utc_time
from weatherstream.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    to_seconds,
    timestamp_ntz_literal,
)
from weatherstream.functions.weather import validated_celsius
from weatherstream.models.training import clamp, feature_vector, fit_and_save, is_fitted
from weatherstream.operators.series import TimeRangeWindows
from weatherstream.scratch import materialise

# Maximum plausible hourly change, in °C. Larger changes are sensor spikes.
_MAX_CHANGE = 5

# Features look back one day, and local time is less than a day behind UTC.
LOOK_BACK = timedelta(days=2)


def temperature_history(readings: DataFrame) -> DataFrame:
    """Return valid temperatures with lags of up to a day and the next hour's `actual_temp`."""
    valid_readings = deduplicate_by_utc_time(
        readings,
        validated_celsius().alias("temperature_2m"),
        "event_time",
        "cloud_cover",
    ).dropna(subset="temperature_2m")
    windows = TimeRangeWindows(["city"], "utc_time", before=DAY, after=HOUR)
    offsets = {
        "actual_temp": HOUR,
        "quarter_ago": -QUARTER_HOUR,
        "hour_ago": -HOUR,
        "three_hours_ago": -3 * HOUR,
        "yesterday": -DAY,
        "yesterday_next": HOUR - DAY,
    }
    columns = {
        name: windows.at("temperature_2m", offset) for name, offset in offsets.items()
    }
    return materialise(windows.add(valid_readings, columns))


def train_temperature(history: DataFrame, cut_off: datetime, location: str) -> None:
    """Fit and save a linear regression of the hourly change. The normal solver takes one pass."""
    change = col("actual_temp") - col("temperature_2m")
    training_df = history.filter(
        _label_known_before(cut_off) & (F.abs(change) <= _MAX_CHANGE)
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    labelled_df = training_df.select(_temperature_features(), change.alias("label"))
    fit_and_save(estimator, labelled_df, location)


def forecast_temperature(
    history: DataFrame, start: datetime, location: str
) -> DataFrame:
    """Return the saved model's `predicted_temp` for each reading at or after `start`."""
    df = history.filter(col("utc_time") >= timestamp_ntz_literal(start))
    change = lit(0.0)
    if is_fitted(history.sparkSession, location):
        model = LinearRegressionModel.load(location)
        df = model.transform(df.select("*", _temperature_features()))
        change = col("prediction")
    prediction = (col("temperature_2m") + change).alias("predicted_temp")
    return df.select("city", "utc_time", "temperature_2m", "actual_temp", prediction)


def rain_history(readings: DataFrame) -> DataFrame:
    """Return readings with one-hour lags and the next-hour precipitation label `wet_next`."""
    measures = ["precipitation", "cloud_cover", "relative_humidity_2m", "pressure_msl"]
    windows = TimeRangeWindows(["city"], "utc_time", before=HOUR, after=HOUR)
    columns = {
        "wet_next": windows.at("precipitation", HOUR) > 0,
        **{f"{measure}_hour_ago": windows.at(measure, -HOUR) for measure in measures},
    }
    return materialise(
        windows.add(deduplicate_by_utc_time(readings, *measures), columns)
    )


def train_rain(history: DataFrame, cut_off: datetime, location: str) -> None:
    """Fit and save a logistic regression that predicts precipitation one hour ahead."""
    training_df = history.filter(
        _label_known_before(cut_off) & col("wet_next").isNotNull()
    )
    label = col("wet_next").cast("double").alias("label")
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=25, tol=1e-4
    )
    fit_and_save(estimator, training_df.select(_rain_features(), label), location)


def nowcast_rain(history: DataFrame, start: datetime, location: str) -> DataFrame:
    """Return the saved model's precipitation `probability` for each reading at or after `start`."""
    df = history.filter(col("utc_time") >= timestamp_ntz_literal(start))
    probability = _is_wet("precipitation")
    if is_fitted(history.sparkSession, location):
        df = LogisticRegressionModel.load(location).transform(
            df.select("*", _rain_features())
        )
        probability = vector_to_array(col("probability"))[1]
    return df.select("city", "utc_time", "wet_next", probability.alias("probability"))


@dataclass(frozen=True)
class Forecaster:
    """The feature preparation, training and prediction steps of a forecasting model."""

    history: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame, datetime, str], None]
    predict: Callable[[DataFrame, datetime, str], DataFrame]

    def backtest(
        self, readings: DataFrame, cut_off: datetime, location: str
    ) -> DataFrame:
        """Train on readings before `cut_off` and predict the rest with the saved model."""
        history = self.history(readings)
        self.train(history, cut_off, location)
        return self.predict(history, cut_off, location)

    def predict_from(
        self, readings: DataFrame, start: datetime, location: str
    ) -> DataFrame:
        """Predict from `start` onward, reading only as much history as the features need."""
        recent_readings = readings.filter(
            col("event_time") >= timestamp_ntz_literal(start - LOOK_BACK)
        )
        return self.predict(self.history(recent_readings), start, location)


FORECASTERS = {
    "temperature": Forecaster(
        temperature_history, train_temperature, forecast_temperature
    ),
    "rain": Forecaster(rain_history, train_rain, nowcast_rain),
}


def _label_known_before(cut_off: datetime) -> Column:
    return col("utc_time") < timestamp_ntz_literal(cut_off - timedelta(seconds=HOUR))


def _temperature_features() -> Column:
    current_temp = col("temperature_2m")
    angle = to_seconds(col("event_time")) % DAY * (2 * math.pi / DAY)
    cloud_fraction = clamp("cloud_cover", 0, 100, default=50) / 100
    daily_cycle = {
        "sine": sin(angle),
        "cosine": cos(angle),
        "half_day_sine": sin(2 * angle),
        "half_day_cosine": cos(2 * angle),
        "clouded_sine": cloud_fraction * sin(angle),
        "clouded_cosine": cloud_fraction * cos(angle),
    }
    changes = {
        "last_quarter": current_temp - col("quarter_ago"),
        "last_hour": current_temp - col("hour_ago"),
        "last_three_hours": (current_temp - col("three_hours_ago")) / 3,
        "this_hour_yesterday": col("yesterday_next") - col("yesterday"),
    }
    clamped_changes = {
        name: clamp(c, -_MAX_CHANGE, _MAX_CHANGE) for name, c in changes.items()
    }
    return feature_vector({**daily_cycle, **clamped_changes})


def _rain_features() -> Column:
    def hourly_change(measure: str, limit: float) -> Column:
        return clamp(col(measure) - col(f"{measure}_hour_ago"), -limit, limit)

    return feature_vector(
        {
            "wet": _is_wet("precipitation"),
            "was_wet": _is_wet("precipitation_hour_ago"),
            "amount": log1p(clamp("precipitation", 0, 50)),
            "amount_trend": hourly_change("precipitation", 2),
            "clouds": clamp("cloud_cover", 0, 100, default=50),
            "cloud_trend": hourly_change("cloud_cover", 50),
            "humidity": clamp("relative_humidity_2m", 0, 100, default=65),
            "humidity_trend": hourly_change("relative_humidity_2m", 30),
            "pressure": clamp("pressure_msl", 970, 1050, default=1013),
            "pressure_trend": hourly_change("pressure_msl", 5),
        }
    )


def _is_wet(column: str) -> Column:
    return when(col(column) > 0, 1.0).otherwise(0.0)
