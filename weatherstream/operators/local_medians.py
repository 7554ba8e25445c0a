"""Spatial outlier detection based on the exact median of each point's neighbours.

The globe is partitioned into tiles, and points within the search radius of a tile's boundary are
replicated to that tile. All neighbours of a point are then available in one task, which avoids
shuffling pairs of points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from weatherstream.functions import geo
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.portions import estimate_task_count
from weatherstream.scratch import materialise

POINTS_PER_SHARD = 5_000
PAIRS_PER_STEP = 50_000

# With tiles eight times the radius, a point is replicated to one other tile on average.
_RADII_PER_TILE = 8
_SHARDS_PER_CORE = 4
_BATCHES_PER_TASK = 16
# Guards the distance bounds against rounding errors.
_DISTANCE_MARGIN_M = 1.0


class _OutlierRule(NamedTuple):
    chord_m: float
    tolerance: float
    min_neighbours: int


def find_local_outliers(
    df: DataFrame,
    time: str,
    value: str,
    radius_m: float,
    tolerance: float,
    min_neighbours: int,
) -> DataFrame:
    """Return points whose `value` differs from their `neighbour_median` by more than `tolerance`.

    `neighbours` counts the other points within `radius_m` at the same `time`; points with fewer
    than `min_neighbours` are skipped. Every point needs a `latitude`, `longitude`, time and
    value. `df` is read several times, so it should be materialised.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = estimate_task_count(df) or cores
    # Most tiles are small, so batch many of them into each Python UDF call.
    batch_id = pmod(xxhash64(time, "_tile", "_shard"), lit(_BATCHES_PER_TASK * tasks))
    rule = _OutlierRule(geo.arc_to_chord(radius_m), tolerance, max(min_neighbours, 1))
    tiled_df = (
        _replicate_to_tiles(df, time, radius_m, _SHARDS_PER_CORE * cores)
        .withColumn("_batch", batch_id)
        .repartition(tasks, "_batch")
        .withColumn("_at", geo.position("latitude", "longitude"))
    )
    stat_cols = {"neighbour_median": lit(0.0), "neighbours": lit(0).cast("bigint")}

    def find_outliers(batch: pa.Table) -> pa.Table:
        return _find_batch_outliers(time, value, rule, batch)

    outliers_df = tiled_df.groupBy("_batch").applyInArrow(
        find_outliers, tiled_df.withColumns(stat_cols).schema
    )
    return outliers_df.select(*df.columns, *stat_cols)


def _replicate_to_tiles(
    df: DataFrame, time: str, radius_m: float, max_shards: int
) -> DataFrame:
    """Replicate each point to every `_tile` and `_shard` needing it; `_own` marks the primary copy.

    Dense tiles are split into shards. Each shard receives all points but evaluates only a subset.
    """
    position = geo.position("latitude", "longitude")
    tile_size = _RADII_PER_TILE * radius_m
    required_shards = least(ceil(count("*") / POINTS_PER_SHARD), lit(max_shards))
    dense_tiles_df = materialise(
        df.groupBy(time, geo.cube_key(position, tile_size).alias("_tile"))
        .agg(required_shards.alias("_shards"))
        .filter(col("_shards") > 1)
    )
    replicated_df = (
        df.withColumn("_at", position)
        .withColumn("_home", geo.cube_key(col("_at"), tile_size))
        .withColumn(
            "_tile", explode(geo.nearby_cube_keys(col("_at"), radius_m, tile_size))
        )
    )
    num_shards = coalesce("_shards", lit(1))
    primary_shard = pmod(xxhash64("latitude", "longitude"), num_shards)
    is_primary = (col("_tile") == col("_home")) & (col("_shard") == primary_shard)
    return (
        lookup_join(replicated_df, dense_tiles_df, [time, "_tile"], df.columns, "left")
        .withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
        .select(*df.columns, "_tile", "_shard", is_primary.alias("_own"))
    )


def _find_batch_outliers(
    time: str, value: str, rule: _OutlierRule, batch: pa.Table
) -> pa.Table:
    """Return the outliers among the primary (`_own`) points in a batch of tiles."""
    keys = [batch[name].to_numpy() for name in (time, "_tile", "_shard")]
    values = batch[value].to_numpy()
    is_primary = batch["_own"].to_numpy()
    positions = np.array([axis.to_numpy() for axis in batch["_at"].flatten()])
    order = np.lexsort([values, *keys])
    key_changed = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    candidates = [(order[:0], values[:0], order[:0])]
    for tile_idx in np.split(order, np.flatnonzero(key_changed) + 1):
        if (
            len(tile_idx) <= rule.min_neighbours
            or values[tile_idx[-1]] - values[tile_idx[0]] <= rule.tolerance
        ):
            continue
        if len(primary_idx := tile_idx[is_primary[tile_idx]]):
            candidates.extend(
                _compute_candidate_medians(
                    rule, positions, values, primary_idx, tile_idx
                )
            )
    row_idx, medians, counts = map(np.concatenate, zip(*candidates))
    is_outlier = ~(np.abs(values[row_idx] - medians) <= rule.tolerance)
    return (
        batch.take(row_idx[is_outlier])
        .append_column("neighbour_median", pa.array(medians[is_outlier], pa.float64()))
        .append_column("neighbours", pa.array(counts[is_outlier], pa.int64()))
    )


def _compute_candidate_medians(
    rule: _OutlierRule,
    at: np.ndarray,
    values: np.ndarray,
    query_idx: np.ndarray,
    nearby_idx: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, medians and neighbour counts for the candidate outliers in `query_idx`.

    `nearby_idx` must list all their potential neighbours, sorted by ascending value.
    """
    box_min = at[:, query_idx].min(axis=1)
    box_max = at[:, query_idx].max(axis=1)
    gap_below = box_min[:, None] - at[:, nearby_idx]
    gap_above = at[:, nearby_idx] - box_max[:, None]
    min_dist = np.linalg.norm(np.maximum(np.maximum(gap_below, gap_above), 0), axis=0)
    max_dist = np.linalg.norm(np.minimum(gap_below, gap_above), axis=0)
    nearby_idx = nearby_idx[min_dist <= rule.chord_m + _DISTANCE_MARGIN_M]
    guaranteed_neighbours = (max_dist <= rule.chord_m - _DISTANCE_MARGIN_M).sum() - 1

    # The median can only be out of tolerance if at least half the neighbours are, on the same side.
    num_lower = np.searchsorted(
        values[nearby_idx], values[query_idx] - rule.tolerance, "right"
    )
    num_higher = len(nearby_idx) - np.searchsorted(
        values[nearby_idx], values[query_idx] + rule.tolerance, "left"
    )
    query_idx = query_idx[
        2 * np.maximum(num_lower, num_higher)
        >= max(rule.min_neighbours, guaranteed_neighbours)
    ]

    if len(query_idx) > 1 and len(query_idx) * len(nearby_idx) > PAIRS_PER_STEP:
        for half_idx in np.array_split(
            query_idx[np.argsort(at[np.argmax(box_max - box_min), query_idx])], 2
        ):
            yield from _compute_candidate_medians(
                rule, at, values, half_idx, nearby_idx
            )
    elif len(query_idx):
        chords = np.sqrt(
            sum(
                np.subtract.outer(axis[query_idx], axis[nearby_idx]) ** 2 for axis in at
            )
        )
        is_neighbour = (chords <= rule.chord_m) & (query_idx[:, None] != nearby_idx)
        counts = is_neighbour.sum(axis=1)
        has_min_neighbours = counts >= rule.min_neighbours
        offsets = (counts.cumsum() - counts)[has_min_neighbours]
        counts = counts[has_min_neighbours]
        median_idx = np.flatnonzero(is_neighbour)[
            [offsets + (counts - 1) // 2, offsets + counts // 2]
        ]
        yield query_idx[has_min_neighbours], values[
            nearby_idx[median_idx % len(nearby_idx)]
        ].mean(axis=0), counts
