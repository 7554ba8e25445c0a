"""Single-linkage clustering of points on a sphere, with runtime independent of point density.

Points are bucketed into cubes small enough that all points in a cube are linked. Linking two
nearby cubes then takes a single close pair rather than an all-pairs comparison: bounding boxes
can rule a link out, and one representative point (`witness`) from each cube can confirm it. Boxes
are subdivided only when both checks are inconclusive.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, shiftleft, sqrt, struct

from weatherstream.functions import geo
from weatherstream.operators.components import with_components
from weatherstream.operators.joins import lookup_join
from weatherstream.scratch import materialise

_BITS_PER_AXIS = 21
_SPLIT_FACTOR = 4
# After this many splits a box is smaller than the rounding error of a position.
_MAX_DEPTH = 20


def with_clusters(
    df: DataFrame, lat_col: str, lng_col: str, link_distance_m: float
) -> DataFrame:
    """Add a `cluster` ID shared by rows connected through links of at most `link_distance_m`.

    Coordinates must be valid.
    """
    max_chord_m = geo.arc_to_chord(link_distance_m)
    cube_size = 0.999 * max_chord_m / math.sqrt(3)
    if cube_size * 2 ** (_BITS_PER_AXIS - 1) <= geo.EARTH_RADIUS_M:
        raise ValueError("the link distance must be at least 11 metres")
    points_df = df.withColumn("_at", geo.position(lat_col, lng_col)).withColumn(
        "_cube", _cube_id(cube_size)
    )
    cubes_df = materialise(_build_bounding_boxes(points_df, cube_size, depth=0))

    edge_dfs = []
    pairs_df = _find_candidate_pairs(cubes_df)
    for depth in range(1, _MAX_DEPTH + 1):
        is_linked = geo.chord_m(col("a.witness"), col("b.witness")) <= max_chord_m
        nearby_df = materialise(
            pairs_df.filter(_min_box_distance_m() <= max_chord_m).withColumn(
                "proven", is_linked
            )
        )
        edge_dfs.append(
            nearby_df.filter("proven").select("cube_a", "cube_b").distinct()
        )
        unresolved_df = nearby_df.join(edge_dfs[-1], ["cube_a", "cube_b"], "left_anti")
        if unresolved_df.isEmpty():
            break
        pairs_df = _split_box_pairs(
            unresolved_df, _build_bounding_boxes(points_df, cube_size, depth)
        )

    edges_df = reduce(DataFrame.union, edge_dfs).toDF("a", "b")
    components_df = materialise(
        with_components(cubes_df.select("_cube"), "_cube", edges_df)
    )
    clustered_df = lookup_join(points_df, components_df, ["_cube"], df.columns)
    return clustered_df.select(*df.columns, col("component").alias("cluster"))


def _grid_index(cube_size: float, depth: int) -> Column:
    """Return the grid index of the box containing a point after `depth` splits."""
    scale = float(_SPLIT_FACTOR) ** depth
    return struct(
        *[floor(col("_at")[axis] / cube_size * scale).alias(axis) for axis in geo.AXES]
    )


def _cube_id(cube_size: float) -> Column:
    index = _grid_index(cube_size, 0)
    offset = 2 ** (_BITS_PER_AXIS - 1)
    return sum(
        shiftleft(index[axis] + offset, i * _BITS_PER_AXIS)
        for i, axis in enumerate(geo.AXES)
    )


def _build_bounding_boxes(
    points_df: DataFrame, cube_size: float, depth: int
) -> DataFrame:
    """Return the bounding box and a representative point of each non-empty grid cell at `depth`."""
    position = col("_at")
    box = struct(
        "index",
        struct(*[F.min(position[axis]).alias(axis) for axis in geo.AXES]).alias("low"),
        struct(*[F.max(position[axis]).alias(axis) for axis in geo.AXES]).alias("high"),
        F.min(position).alias("witness"),
    )
    indexed_df = points_df.withColumns(
        {
            "parent": _grid_index(cube_size, depth - 1),
            "index": _grid_index(cube_size, depth),
        }
    )
    return indexed_df.groupBy("_cube", "parent", "index").agg(box.alias("box"))


def _find_candidate_pairs(cubes_df: DataFrame) -> DataFrame:
    """Return a superset of the cube pairs that are at most two grid steps apart."""
    index = col("index")
    left_df = cubes_df.select(
        "_cube", "box", explode(geo.nearby_cube_keys(index, 2, 4))
    )
    right_df = cubes_df.select("_cube", "box", geo.cube_key(index, 4))
    pairs_df = left_df.toDF("cube_a", "a", "area").join(
        right_df.toDF("cube_b", "b", "area"), "area"
    )
    return pairs_df.filter(col("cube_a") < col("cube_b")).drop("area")


def _split_box_pairs(pairs_df: DataFrame, child_boxes_df: DataFrame) -> DataFrame:
    split_df = pairs_df.selectExpr(
        "cube_a", "cube_b", "a.index AS of_a", "b.index AS of_b"
    )
    for side in ("a", "b"):
        split_df = split_df.join(
            child_boxes_df.select("parent", "box").toDF(f"of_{side}", side),
            f"of_{side}",
        )
    return split_df.drop("of_a", "of_b")


def _min_box_distance_m() -> Column:
    """Return the minimum distance between bounding boxes `a` and `b`."""
    gaps = [
        expr(f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)")
        for axis in geo.AXES
    ]
    return sqrt(sum(F.pow(gap, 2) for gap in gaps))
