"""Order-dependent aggregates over groups that are too large for one task.

A window over a whole group sends that group to a single task. These operators split each group
into blocks, sort rows only within a block, and run group-wide windows on one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, shiftright, when

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[str], Column], Column]

_VALUE_BLOCK_BITS = 16


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add running `totals` over all preceding rows with the same key; null for the first row.

    Rows are ordered by `block`, and within a block by `order`.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in totals.items()
        }

    df = df.withColumns(
        {"_block": block, **{name: v for name, (_, v) in totals.items()}}
    )
    block_offsets_df = (
        df.groupBy(*keys, "_block")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()])
        .withColumns(aggregate_preceding(keys, "_block"))
    )
    return (
        df.withColumn("_real", lit(True))
        .unionByName(
            block_offsets_df.withColumn("_real", lit(False)), allowMissingColumns=True
        )
        .withColumns(aggregate_preceding([*keys, "_block"], "_real", *order))
        .filter("_real")
        .drop("_real", "_block")
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `block` and then by `order`."""
    counts_df = with_preceding_totals(
        df, keys, block, order, {output_col: (F.sum, lit(1))}
    )
    return counts_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer `value_col`, with counts in `weight_col`.

    Block totals identify which blocks of 65,536 values contain a requested rank, and only those
    are sorted. Nulls are ignored, and keys with only null values are omitted. `histogram_df` is
    read twice.
    """
    bucketed_df = histogram_df.filter(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        weight_col,
        shiftright(value_col, _VALUE_BLOCK_BITS).alias("_block")
    )
    key_window = Window.partitionBy(*keys)
    block_totals_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.sum(weight_col).alias("_inside"))
        .withColumn("_all", F.sum("_inside").over(key_window))
        .withColumn(
            "_below",
            F.sum("_inside").over(key_window.orderBy("_block")) - col("_inside"),
        )
    )

    def reaches_percentile(count: Column, pct: Column | int) -> Column:
        return count * 100 >= col("_all") * pct

    count_below = col("_below")
    contains_percentile = exists(
        lit(list(percentiles.values())),
        lambda pct: reaches_percentile(count_below + col("_inside"), pct)
        & ~reaches_percentile(count_below, pct),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    percentile_aggs = [
        F.min(when(reaches_percentile(col("_rank"), pct), col(value_col))).alias(name)
        for name, pct in percentiles.items()
    ]
    return (
        bucketed_df.join(block_totals_df.filter(contains_percentile), [*keys, "_block"])
        .withColumn("_rank", count_below + F.sum(weight_col).over(block_window))
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
