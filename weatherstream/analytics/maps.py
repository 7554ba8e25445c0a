"""Weather aggregations on a latitude/longitude grid."""

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    lit,
    min_by,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from weatherstream.analytics.observations import (
    deduplicate_by_local_time,
    deduplicate_by_site,
)
from weatherstream.functions.clock import (
    HOUR,
    hour_start,
    period_index,
    period_start,
    utc_time,
)
from weatherstream.functions.geo import (
    MAP_CELLS_PER_DEGREE,
    MAP_TOP_ROW,
    MAP_WIDTH,
    map_column,
    map_row,
    valid_coordinates,
)
from weatherstream.functions.weather import validated_celsius
from weatherstream.operators.components import with_components
from weatherstream.scratch import materialise

ZOOM_LEVELS = (1, 2, 4)
LAPSE_AREA_DEGREES = 5


def map_layers(readings: DataFrame) -> DataFrame:
    """Build hourly grids at 1, 2 and 4 cells per degree by rolling up the finest resolution."""
    longitude = when(col("longitude") == 180, -180).otherwise(col("longitude"))
    base_grid = (
        deduplicate_by_site(
            readings, validated_celsius().alias("celsius"), "precipitation"
        )
        .groupBy(
            hour_start(col("utc_time")).alias("utc_hour"),
            map_row().alias("cell_y"),
            floor(longitude * MAP_CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(
            count("*").alias("readings"),
            F.sum("celsius").alias("temp_sum"),
            count("celsius").alias("temp_count"),
            F.max("precipitation").alias("precipitation"),
        )
    )
    scale = col("cells_per_degree") / MAP_CELLS_PER_DEGREE
    cell_keys = [
        floor(col(axis) * scale).cast("int").alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return (
        base_grid.withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .groupBy("cells_per_degree", "utc_hour", *cell_keys)
        .agg(
            F.sum("readings").alias("readings"),
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp"),
            F.max("precipitation").alias("max_precipitation"),
        )
    )


def filled_temperature_map(readings: DataFrame, steps: int = 6) -> DataFrame:
    """Build a daily temperature grid, filling gaps up to `steps` cells from a measured cell.

    An empty cell gets the mean of its filled neighbours. These can only be in the frontier (the
    most recently filled cells), so each step is one aggregation that propagates only its values.
    """
    cell_keys = ["event_date", "cell_y", "cell_x"]
    is_valid = (
        col("event_time").isNotNull()
        & valid_coordinates()
        & validated_celsius().isNotNull()
    )
    filled = (
        readings.filter(is_valid)
        .groupBy(col("event_time").cast("date"), map_row(), map_column())
        .agg(avg("temperature_2m"), lit(0))
        .toDF(*cell_keys, "temperature", "fill_round")
    )
    neighbourhood_offsets = _build_grid_offsets(
        ["dy", "dx"], itertools.product((-1, 0, 1), repeat=2)
    )
    zero_offset = _build_grid_offsets(["dy", "dx"], [(0, 0)])
    is_same_cell = (col("dy") == 0) & (col("dx") == 0)
    for step in range(1, steps + 1):
        offsets = when(col("fill_round") == step - 1, neighbourhood_offsets).otherwise(
            zero_offset
        )
        filled = (
            filled.select("*", inline(offsets))
            .withColumns(_apply_grid_offset("cell_y", "cell_x"))
            .filter(F.abs("cell_y") <= MAP_TOP_ROW)
            .groupBy(*cell_keys)
            .agg(
                coalesce(
                    F.max(when(is_same_cell, col("temperature"))), avg("temperature")
                ),
                coalesce(F.max(when(is_same_cell, col("fill_round"))), lit(step)),
            )
            .toDF(*filled.columns)
        )
    return filled


def rain_systems(readings: DataFrame) -> DataFrame:
    """Find connected components of precipitation in space and time, with their extent and peak."""
    # Indexing by hour, row and column gives adjacent cells nearby IDs, in reporting order.
    # Padding rows prevent an offset past a pole from overflowing into another hour.
    row_index = col("hour_no") * (2 * MAP_TOP_ROW + 3) + col("y") + MAP_TOP_ROW + 1
    vertex_id = row_index * MAP_WIDTH + col("x")
    vertices = materialise(
        readings.filter(
            (col("precipitation") > 0) & valid_coordinates() & utc_time().isNotNull()
        )
        .groupBy(period_index(utc_time(), HOUR), map_row(), map_column())
        .agg(F.max("precipitation"))
        .toDF("hour_no", "y", "x", "peak")
        .withColumn("spot", vertex_id)
    )
    forward_offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    edges = (
        vertices.select(
            "*", inline(_build_grid_offsets(["dh", "dy", "dx"], forward_offsets))
        )
        .withColumns(
            {"hour_no": col("hour_no") + col("dh"), **_apply_grid_offset("y", "x")}
        )
        .select(col("spot").alias("a"), vertex_id.alias("b"))
        .join(vertices.select(col("spot").alias("b")), "b", "left_semi")
    )
    return (
        with_components(vertices, "spot", edges)
        .groupBy("component")
        .agg(
            period_start(F.min("hour_no"), HOUR).alias("first_hour"),
            min_by("y", "spot").alias("first_y"),
            min_by("x", "spot").alias("first_x"),
            period_start(F.max("hour_no"), HOUR).alias("last_hour"),
            count("*").alias("spots"),
            count_distinct("y", "x").alias("cells"),
            F.max("peak").alias("peak"),
        )
        .drop("component")
    )


def lapse_rates(readings: DataFrame, min_elevations: int = 3) -> DataFrame:
    """Fit a linear regression of temperature on elevation per five-degree area and local day."""
    celsius = col("celsius")
    elevation_km = col("elevation") / 1000
    area_keys = [
        floor(col(coordinate) / LAPSE_AREA_DEGREES).cast("int").alias(name)
        for name, coordinate in (("area_y", "latitude"), ("area_x", "longitude"))
    ]
    valid_celsius = when(valid_coordinates(), validated_celsius()).alias("celsius")
    return (
        deduplicate_by_local_time(
            readings, valid_celsius, "latitude", "longitude", "elevation"
        )
        .dropna(subset=["celsius", "elevation"])
        .groupBy(col("event_time").cast("date").alias("event_date"), *area_keys)
        .agg(
            count("*").alias("readings"),
            regr_slope(celsius, elevation_km).alias("lapse_per_km"),
            regr_intercept(celsius, elevation_km).alias("sea_level_temp"),
            when(F.min(celsius) < F.max(celsius), regr_r2(celsius, elevation_km)).alias(
                "r_squared"
            ),
            count_distinct("elevation").alias("elevations"),
        )
        .filter(col("elevations") >= min_elevations)
        .drop("elevations")
    )


def _build_grid_offsets(
    field_names: Sequence[str], offsets: Iterable[Sequence[int]]
) -> Column:
    """Build a literal array with one struct of `field_names` per grid offset."""
    structs = [
        ", ".join(f"{n} AS {name}" for n, name in zip(offset, field_names))
        for offset in offsets
    ]
    return expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")


def _apply_grid_offset(y_column: str, x_column: str) -> dict[str, Column]:
    return {
        y_column: col(y_column) + col("dy"),
        x_column: pmod(col(x_column) + col("dx"), lit(MAP_WIDTH)),
    }
