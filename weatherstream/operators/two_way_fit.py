"""Least-squares fit of `value = period level + unit offset` on an unbalanced panel.

This is a two-way fixed effects model. Demeaning by unit leaves a linear system with one unknown
per period. The solution is not unique, since a constant can shift between levels and offsets, so
offsets are constrained to sum to zero within each connected component of units. This fixes a
weighted sum of the component's levels, where a period's weight is the sum of 1 / (the unit's
period count) over its units. The weighted period means satisfy this constraint and conjugate
gradient steps preserve it, so the components never have to be computed.

The solver is matrix-free. Observations are grouped by unit once, and each iteration is one pass
over those groups. Tasks only emit vectors with one value per period: 7 MB for a century of hourly
periods, regardless of the number of units.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, struct

from weatherstream.scratch import materialise

_TOLERANCE = 1e-11
# In exact arithmetic the worst case is one iteration per period; a dozen in total is typical.
_STEPS_PER_PERIOD = 10


def fit_period_levels(panel_df: DataFrame) -> DataFrame:
    """Fit the model to `panel_df` (`unit`, integer `period`, `value`; one row per unit and period).

    Returns one row per period with its number of `units`, unweighted `mean` and fitted `level`.
    """
    units_df = materialise(
        panel_df.groupBy("unit").agg(
            collect_list(struct("period", "value")).alias("cells"),
            (1 / count("*")).alias("share"),
            avg("value").alias("own"),
        )
    )
    period_stats = (
        units_df.select("share", "own", inline("cells"))
        .groupBy("period")
        .agg(
            count("*").alias("units"),
            avg("value").alias("mean"),
            F.sum(col("value") - col("own")).alias("target"),
            F.sum("share").alias("weight"),
            (F.sum(col("share") * col("value")) / F.sum("share")).alias("start"),
        )
        .toArrow()
        .sort_by("period")
    )
    period_ids, unit_counts, rhs, weights, initial_levels = (
        period_stats[name].to_numpy()
        for name in ("period", "units", "target", "weight", "start")
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        sum_means = partial(_sum_unit_means, period_ids, vector)
        partial_sums_df = units_df.select("cells.period").mapInArrow(
            sum_means, "place long, pull double"
        )
        period_sums = (
            partial_sums_df.groupBy("place").sum("pull").toArrow().sort_by("place")
        )
        return unit_counts * vector - period_sums["sum(pull)"].to_numpy()

    error_threshold = _TOLERANCE**2 * (unit_counts**2.0 / weights).sum()
    levels = _conjugate_gradients(matvec, rhs, weights, initial_levels, error_threshold)
    solution = period_stats.select(["period", "units", "mean"]).append_column(
        "level", pa.array(levels)
    )
    return panel_df.sparkSession.createDataFrame(solution)


def _sum_unit_means(
    numbers: np.ndarray, vector: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average `vector` over each unit's periods, then sum the partition's unit means per period."""
    period_sums = np.zeros(len(numbers))
    for batch in batches:
        period_counts = batch["period"].value_lengths().to_numpy()
        unit_idx = np.repeat(np.arange(len(period_counts)), period_counts)
        period_idx = np.searchsorted(numbers, batch["period"].flatten().to_numpy())
        unit_means = np.bincount(unit_idx, vector[period_idx]) / period_counts
        period_sums += np.bincount(period_idx, unit_means[unit_idx], len(numbers))
    yield pa.record_batch({"place": np.arange(len(numbers)), "pull": period_sums})


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    weights: np.ndarray,
    initial_levels: np.ndarray,
    error_threshold: float,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` from `initial_levels`, with `weights` as diagonal preconditioner."""
    levels = initial_levels
    residual = rhs - matvec(initial_levels)
    direction = residual / weights
    error = residual @ direction
    for _ in range(_STEPS_PER_PERIOD * len(initial_levels) + 1):
        if error <= error_threshold:
            return levels
        product = matvec(direction)
        step_size = error / (direction @ product)
        levels = levels + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / weights)
        direction = residual / weights + error / previous_error * direction
    raise ArithmeticError("the period levels did not converge")
