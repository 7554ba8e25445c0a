"""Classify a reading's weather condition from its other measures with a decision tree.

A tree suits the task because weather codes are themselves thresholds on cloud cover,
precipitation, snowfall and humidity. `weathercode` is never used as a feature.
"""

from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, cbrt, coalesce, col, get, lit, rint

from weatherstream.functions.clock import timestamp_ntz_literal
from weatherstream.functions.weather import (
    CONDITION_CODES,
    OTHER_CONDITION,
    condition_label,
    to_celsius,
    to_kmh,
)
from weatherstream.models.training import feature_vector, fit_and_save, is_fitted
from weatherstream.scratch import materialise

_LABELS = list(CONDITION_CODES)
_BASELINE_PREDICTION = "Partly Cloudy"

# Lower than any real value, so a single split can isolate missing values.
_MISSING_SENTINEL = -1_000.0


def in_training_set(cut_off: datetime) -> Column:
    """Return whether a reading predates `cut_off` (local time) and has a known condition."""
    is_before_cut_off = (col("event_time") < timestamp_ntz_literal(cut_off)) & col(
        "event_time"
    ).isNotNull()
    return is_before_cut_off & (condition_label() != OTHER_CONDITION)


def train(readings: DataFrame, cut_off: datetime, location: str) -> None:
    """Fit the decision tree on the training set and save it.

    One pass counts rows per label and combination of rounded measures. The tree's many passes
    then use those weighted examples, which stop growing once every combination has been seen.
    """
    label = (array_position(lit(_LABELS), condition_label()) - 1).cast("double")
    measures = _rounded_measures()
    frequencies = materialise(
        readings.filter(in_training_set(cut_off))
        .groupBy(
            label.alias("label"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .count()
    )
    training_df = frequencies.select(
        feature_vector({name: col(name) for name in measures}),
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": _LABELS}}
        ),
        "count",
    )
    # Require several combinations per leaf to avoid overfitting to one reading and its duplicates.
    estimator = DecisionTreeClassifier(
        maxDepth=7, maxBins=128, minInstancesPerNode=20, weightCol="count", seed=0
    )
    fit_and_save(estimator, training_df, location)


def predict(readings: DataFrame, location: str) -> DataFrame:
    """Return each reading's actual `condition_label` and the saved model's `predicted_label`."""
    prediction = lit(_BASELINE_PREDICTION)
    if is_fitted(readings.sparkSession, location):
        model = DecisionTreeClassificationModel.load(location)
        features = feature_vector(_rounded_measures())
        readings = model.transform(readings.select("id", "weathercode", features))
        prediction = get(lit(_LABELS), col("prediction").cast("int"))
    return readings.select(
        "id",
        condition_label().alias("condition_label"),
        prediction.alias("predicted_label"),
    )


def _rounded_measures() -> dict[str, Column]:
    """Return the features, binned to roughly the resolution of the condition thresholds."""
    precipitation_cols = ("precipitation", "rain", "showers", "snowfall")
    measures = {
        **{name: rint(3 * cbrt(name)) for name in precipitation_cols},
        "cloud_cover": col("cloud_cover"),
        "humidity": rint("relative_humidity_2m"),
        "warmth": rint(to_celsius(col("temperature_2m")) / 10 - 0.5),
        "wind": rint(to_kmh(col("wind_speed_10m")) / 10),
    }
    return {
        name: coalesce(value, lit(_MISSING_SENTINEL))
        for name, value in measures.items()
    }
