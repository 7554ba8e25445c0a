"""Fit, save and apply MLlib models over named feature columns."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, greatest, least, lit

from weatherstream.errors import NoModel
from weatherstream.sources import files


def clamp(value: Column | str, low: float, high: float, default: float = 0.0) -> Column:
    """Fill nulls with `default` and clamp to [`low`, `high`], so sentinel values can't dominate."""
    filled = coalesce(value, lit(default)).cast("double")
    return least(greatest(filled, lit(float(low))), lit(float(high)))


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble `features`, which must be non-null, into an MLlib vector column."""
    values = array(*[value.cast("double") for value in features.values()])
    return array_to_vector(values).alias("features")


def fit_and_save(estimator: Estimator, training_df: DataFrame, location: str) -> None:
    """Fit and save a model to a new `location`, or write a baseline marker if there is no data."""
    if training_df.isEmpty():
        files.write_text(
            training_df.sparkSession,
            f"{location}/baseline",
            "no examples to learn from",
        )
    else:
        estimator.fit(training_df).save(location)


def is_fitted(spark: SparkSession, location: str) -> bool:
    """Return whether `location` holds a fitted model rather than a baseline; raise if missing."""
    if not files.exists(spark, location):
        raise NoModel(f"there is no model at {location}")
    return not files.exists(spark, f"{location}/baseline")
