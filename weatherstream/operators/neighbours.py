"""Exact k-nearest-neighbour search on a sphere, without a cross join.

Follows Zhang, Li and Jestes (2012). Rows that are close on a Z-order curve are usually close in
space, so a probe's neighbours on the curve give an upper bound on the distance to its true nearest
targets. Each probe then searches that radius on a grid of matching resolution, from a few metres
in dense areas to half the globe for isolated points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    shiftleft,
    sort_array,
    spark_partition_id,
    transform,
)

from weatherstream.functions import geo
from weatherstream.operators.joins import lookup_join
from weatherstream.scratch import materialise

# Added to the search radius so that all tied targets remain candidates.
_TIE_MARGIN_M = 1.5
_CURVE_BITS = 20


def nearest_candidates(
    probes_df: DataFrame, targets_df: DataFrame, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each probe to a small set of candidate targets that includes its `k` nearest.

    Probes need a valid `latitude` and `longitude`, and targets a valid `lat` and `lng`. Only rows
    with equal `keys` are joined. The result has the columns of both inputs and their `distance`
    in metres. It includes every target up to one metre farther than the k-th nearest.
    """
    probes_df = probes_df.withColumn("_at", geo.position("latitude", "longitude"))
    targets_df = targets_df.withColumn("_target", geo.position("lat", "lng"))
    bounded_df = materialise(
        _with_search_radius(probes_df, targets_df, k, keys).withColumn(
            "_side", F.pow(2, ceil(log2(2 * col("_radius"))))
        )
    )
    # Cube sizes are powers of two from 4 metres to the size of the earth: at most 24 values.
    cube_sizes = [
        row[0] for row in bounded_df.select("_side").distinct().collect()
    ] or [1.0]
    cube_size = col("_side")
    search_cubes_df = bounded_df.withColumn(
        "_cube", explode(geo.nearby_cube_keys(col("_at"), col("_radius"), cube_size))
    )
    indexed_df = targets_df.withColumn("_side", explode(lit(cube_sizes)))
    indexed_df = indexed_df.withColumn("_cube", geo.cube_key(col("_target"), cube_size))
    return (
        lookup_join(
            indexed_df, search_cubes_df, [*keys, "_side", "_cube"], ["lat", "lng"]
        )
        .filter(geo.chord_m(col("_at"), col("_target")) <= col("_radius"))
        .drop("_at", "_target", "_radius", "_side", "_cube")
        .withColumn(
            "distance", geo.great_circle_m("latitude", "longitude", "lat", "lng")
        )
    )


def _with_search_radius(
    probes_df: DataFrame, targets_df: DataFrame, k: int, keys: Sequence[str]
) -> DataFrame:
    """Add a `_radius` per probe covering at least `k` targets, or the whole earth as a fallback."""
    targets_df = targets_df.select(*keys, "_target", col("_target").alias("_at"))
    z_ordered_df = (
        probes_df.unionByName(targets_df, allowMissingColumns=True)
        .withColumn("_curve", _z_order(col("_at")))
        .repartitionByRange(*keys, "_curve")
        .withColumn("_stretch", spark_partition_id())
    )
    # Any k targets give a valid upper bound, so partition boundaries don't affect correctness.
    curve_window = Window.partitionBy("_stretch", *keys).orderBy("_curve")
    adjacent_targets = [
        expr(f"{window_fn}(_target, {offset}) IGNORE NULLS").over(curve_window)
        for window_fn in ("lag", "lead")
        for offset in range(1, k + 1)
    ]
    distances = transform(
        array_compact("_beside"), lambda t: geo.chord_m(col("_at"), t)
    )
    radius = coalesce(get(sort_array(distances), k - 1), lit(2 * geo.EARTH_RADIUS_M))
    return (
        z_ordered_df.withColumn("_beside", array(*adjacent_targets))
        .filter(col("_target").isNull())
        .select(*probes_df.columns, (radius + _TIE_MARGIN_M).alias("_radius"))
    )


def _z_order(point: Column) -> Column:
    """Interleave the bits of x, y and z. Parsing binary digits as octal spaces them three apart."""
    steps_per_metre = (2**_CURVE_BITS - 1) / (2 * geo.EARTH_RADIUS_M)
    coords = [
        floor((point[axis] + geo.EARTH_RADIUS_M) * steps_per_metre) for axis in geo.AXES
    ]
    return sum(
        shiftleft(conv(F.bin(coord), 8, 10).cast("bigint"), i)
        for i, coord in enumerate(coords)
    )
