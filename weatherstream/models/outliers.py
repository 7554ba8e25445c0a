"""Detect multivariate outliers in weather readings.

The model is a multivariate normal distribution, which gives each measure's expected value
conditional on the others. A reading's score is its largest absolute conditional z-score. This
flags inconsistent measures, such as an apparent temperature far from the measured one or strong
gusts without wind, even when each value is plausible on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    cbrt,
    col,
    cos,
    get,
    lit,
    radians,
    sin,
    when,
)

from weatherstream.errors import NoModel
from weatherstream.functions.weather import (
    OTHER_CONDITION,
    condition_label,
    to_celsius,
    to_kmh,
)
from weatherstream.schemas import MEASURES
from weatherstream.sources.tables import TableSpec, Table

MODEL = TableSpec(
    "usual_measures",
    {
        "place": "int",
        "measure": "string",
        "mean": "double",
        "covariance": "array<double>",
    },
)

# Precipitation is long-tailed, so a lower threshold would flag heavy snowfall as a fault.
OUTLIER_THRESHOLD = 8.0

# The source measure of each feature. Wind direction appears twice, as sine and cosine.
_FEATURE_MEASURES = [*MEASURES, "wind_direction_10m"]
_NUM_FEATURES = len(_FEATURE_MEASURES)

_REFITS = 2
# Variance floor: measures have one decimal place, so no relation between them is more precise.
_ROUNDING_VARIANCE = 0.1**2
_MAX_ABS_VALUE = 1e6


@dataclass(frozen=True)
class UsualMeasures:
    """Feature means and covariance matrix. Features that were never observed have a NaN mean."""

    mean: np.ndarray
    covariance: np.ndarray

    @property
    def is_empty(self) -> bool:
        """Whether no feature was observed in training, in which case every reading scores 0."""
        return bool(np.isnan(self.mean).all())

    def save(self, spark: SparkSession, table: Table) -> None:
        """Write the model to a `MODEL` table. Raise `NoModel` for an empty model."""
        if self.is_empty:
            raise NoModel("there are no measures to learn the outlier model from")
        columns = [
            range(_NUM_FEATURES),
            _FEATURE_MEASURES,
            self.mean,
            self.covariance.tolist(),
        ]
        table.replace(
            spark.createDataFrame(pa.table(dict(zip(MODEL.columns, columns))))
        )

    @classmethod
    def load(cls, spark: SparkSession, table: Table) -> "UsualMeasures":
        """Load a saved model from `table`."""
        rows = sorted(table.read(spark).collect())
        if not rows:
            raise NoModel(f"there is no outlier model at {table.location}")
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.covariance for row in rows]),
        )

    def assess(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's outlier score and the index of its most anomalous feature.

        Missing features and those unseen in training are marginalised out rather than imputed.
        """
        scores = np.zeros(len(values))
        suspect_indices = np.zeros(len(values), dtype=int)
        present = ~np.isnan(values - self.mean)
        presence_masks = present @ (1 << np.arange(_NUM_FEATURES))
        for mask in np.unique(presence_masks[presence_masks > 0]):
            rows = np.flatnonzero(presence_masks == mask)
            cols = np.flatnonzero(present[rows[0]])
            precision = np.linalg.inv(self.covariance[np.ix_(cols, cols)])
            deviations = values[np.ix_(rows, cols)] - self.mean[cols]
            z_scores = np.abs(deviations @ precision) / np.sqrt(np.diag(precision))
            scores[rows], suspect_indices[rows] = (
                z_scores.max(axis=1),
                cols[z_scores.argmax(axis=1)],
            )
        return scores, suspect_indices


def fit(readings: DataFrame) -> UsualMeasures:
    """Fit on all readings, then refit without the outliers flagged by the previous fit.

    Means and covariances are estimated from pairwise-complete observations.
    """
    features = readings.select(_features())
    model = None
    for _ in range(1 + _REFITS):
        sums = (
            features.mapInArrow(
                partial(_compute_moments, model), "entry long, total double"
            )
            .groupBy("entry")
            .sum("total")
        )
        moments = np.zeros((3, _NUM_FEATURES, _NUM_FEATURES))
        for index, total in sums.collect():
            moments.flat[index] = total
        model = _fit_from_moments(*moments)
    return model


def score(readings: DataFrame, model: UsualMeasures) -> DataFrame:
    """Return each reading's `outlier_score` (typically about 2) and outliers' `suspect_measure`."""

    @arrow_udf("score double, suspect bigint")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.assess(_feature_matrix(features)), ["score", "suspect"]
        )

    is_outlier = col("verdict.score") > OUTLIER_THRESHOLD
    suspect_measure = get(lit(_FEATURE_MEASURES), col("verdict.suspect").cast("int"))
    return readings.withColumn("verdict", score_batch(_features())).select(
        "id",
        "city",
        "event_time",
        col("verdict.score").alias("outlier_score"),
        is_outlier.alias("is_outlier"),
        when(is_outlier, suspect_measure).alias("suspect_measure"),
    )


def _features() -> Column:
    """Build the feature array, with units normalised and measures rescaled to be roughly linear."""
    angle = radians("wind_direction_10m")
    label = condition_label()
    reports_precipitation = label.isin("Rainy", "Snowy", "Stormy")
    rescaled = {
        **{
            name: to_celsius(col(name))
            for name in ("temperature_2m", "apparent_temperature")
        },
        **{name: to_kmh(col(name)) for name in ("wind_speed_10m", "wind_gusts_10m")},
        **{
            name: cbrt(name)
            for name in ("precipitation", "rain", "showers", "snowfall")
        },
        "weathercode": when(label != OTHER_CONDITION, reports_precipitation),
        "wind_direction_10m": sin(angle),
    }
    values = [
        *[rescaled.get(name, col(name)).cast("double") for name in MEASURES],
        cos(angle),
    ]
    return array(*values).alias("features")


def _feature_matrix(features: pa.Array) -> np.ndarray:
    values = (
        features.flatten().to_numpy(zero_copy_only=False).reshape(-1, _NUM_FEATURES)
    )
    return np.clip(values, -_MAX_ABS_VALUE, _MAX_ABS_VALUE)


def _compute_moments(
    previous: UsualMeasures | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sum and sum of products per feature pair, over inliers with both present."""
    moments = np.zeros((3, _NUM_FEATURES, _NUM_FEATURES))
    for batch in batches:
        values = _feature_matrix(batch["features"])
        if previous is not None:
            values = values[previous.assess(values)[0] <= OUTLIER_THRESHOLD]
        present = 1.0 - np.isnan(values)
        filled = np.nan_to_num(values)
        moments += [present.T @ present, filled.T @ present, filled.T @ filled]
    yield pa.record_batch({"entry": np.arange(moments.size), "total": moments.ravel()})


def _fit_from_moments(
    counts: np.ndarray, sums: np.ndarray, products: np.ndarray
) -> UsualMeasures:
    means = sums / np.maximum(counts, 1)
    # Pairwise covariances come from different rows, so the matrix can have negative eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(
        products / np.maximum(counts, 1) - means * means.T
    )
    covariance = (
        eigenvectors * (np.abs(eigenvalues) + _ROUNDING_VARIANCE) @ eigenvectors.T
    )
    return UsualMeasures(
        np.where(np.diag(counts) > 0, np.diag(means), np.nan), covariance
    )
