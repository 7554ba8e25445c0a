"""Time-series operators that partition each series into calendar blocks.

A task sorts one block at a time, regardless of the length of a key's history. All operators expect
at most one row per key and timestamp.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from weatherstream.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    period_index,
    seconds_interval,
    to_micros,
)
from weatherstream.operators.portions import repartition_by_keys
from weatherstream.operators.running import AggregateSpec

# Block length as a multiple of its total overlap with adjacent blocks; the minimum is one day.
_BLOCK_TO_MARGIN_RATIO = 4


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    same: Sequence[str] = (),
    max_step: int | None = None,
    totals: Mapping[str, AggregateSpec] | None = None,
    min_rows: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate each series into maximal runs of consecutive rows (gaps and islands).

    A run continues while the `same` columns are unchanged and non-null, and rows are at most
    `max_step` seconds apart. Each run of at least `min_rows` produces a row with `first_time`,
    `last_time`, `readings`, the `same` columns and the `totals`, plus `next_time` and
    `next_<column>` from the row following the run.

    Runs are first detected within daily blocks. Only a block's first and last segments can
    continue into another block, so only those are merged across blocks. Both stages use `tasks`
    partitions, or Spark's default partitioning if it is not set.
    """
    totals = {"readings": (F.sum, lit(1)), **(totals or {})}
    total_aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()]
    time_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    lead_cols = {"next_time": "first_time", **{f"next_{name}": name for name in same}}

    def compute_run_id(window: WindowSpec, continues_run: Column) -> Column:
        if max_step is not None:
            continues_run &= col("first_time") <= lag("last_time").over(
                window
            ) + seconds_interval(max_step)
        for name in same:
            continues_run &= lag(name).over(window) == col(name)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)

    block = col("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    has_previous = lag(block).over(block_window).isNotNull()
    df = df.select(
        *keys,
        *same,
        *[value.alias(name) for name, (_, value) in totals.items()],
        col(time).alias("first_time"),
        col(time).alias("last_time"),
        period_index(col(time), DAY).alias("_block"),
    )
    segments_df = (
        repartition_by_keys(df, tasks, [*keys, "_block"])
        .withColumn("_edge", ~has_previous | lead(block).over(block_window).isNull())
        .withColumn("_run", compute_run_id(block_window, has_previous))
        .groupBy(*keys, "_block", "_run", *same)
        .agg(*time_aggs, *total_aggs, bool_or("_edge").alias("_edge"))
        .withColumns(
            {
                name: lead(source).over(block_window)
                for name, source in lead_cols.items()
            }
        )
        .filter(col("_edge") | (col("readings") >= min_rows))
    )

    # Interior segments stay partitioned by block; a key's boundary segments share a null `_lane`.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_time")
    is_last_in_block = col("next_time").isNull()
    cross_block_leads = {
        name: when(is_last_in_block, lead(source).over(merge_window)).otherwise(
            col(name)
        )
        for name, source in lead_cols.items()
    }
    return (
        repartition_by_keys(
            segments_df.withColumn("_lane", when(~col("_edge"), block)),
            tasks,
            [*keys, "_lane"],
        )
        .withColumns(
            {
                "_run": compute_run_id(
                    merge_window, lag(block).over(merge_window) != block
                ),
                **cross_block_leads,
            }
        )
        .groupBy(*keys, "_lane", "_run", *same)
        .agg(
            *time_aggs,
            *total_aggs,
            *[max_by(name, "last_time").alias(name) for name in lead_cols],
        )
        .filter(col("readings") >= min_rows)
        .drop("_lane", "_run")
    )


class TimeRangeWindows:
    """Time-range windows over each series, with a fixed maximum lookback and lookahead.

    Rows near a block boundary are replicated to the adjacent block, so no window is truncated.
    """

    def __init__(
        self, keys: Sequence[str], time: str, before: int = 0, after: int = 0
    ) -> None:
        self._time = time
        self._before = before
        self._after = after
        self._block_micros = (
            max(DAY, _BLOCK_TO_MARGIN_RATIO * (before + after)) * MICROS_PER_SECOND
        )
        self._window = Window.partitionBy(*keys, "_block").orderBy("_micros")

    def between(self, start: int, end: int) -> WindowSpec:
        """Return a window `start` to `end` seconds after the current row; negative is earlier."""
        if start < -self._before or end > self._after:
            raise ValueError(
                f"{start} to {end} seconds lies outside the declared surroundings"
            )
        return self._window.rangeBetween(
            start * MICROS_PER_SECOND, end * MICROS_PER_SECOND
        )

    def at(self, column: str, offset: int) -> Column:
        """Return `column` from the row exactly `offset` seconds after the current row, or null."""
        return F.max(column).over(self.between(offset, offset))

    def next(self, column: str) -> Column:
        """Return `column` from the next row, or null if that row is beyond the lookahead."""
        gap = lead("_micros").over(self._window) - col("_micros")
        return when(
            gap <= self._after * MICROS_PER_SECOND, lead(column).over(self._window)
        )

    def add(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add `columns` computed over these windows to `df`."""

        def get_block_index(offset: int) -> Column:
            shifted_micros = col("_micros") + offset * MICROS_PER_SECOND
            return call_function("div", shifted_micros, lit(self._block_micros))

        target_blocks = sequence(
            get_block_index(-self._after), get_block_index(self._before)
        )
        return (
            df.withColumn("_micros", to_micros(col(self._time)))
            .withColumn("_block", explode(target_blocks))
            .withColumns(dict(columns))
            .filter(col("_block") == get_block_index(0))
            .drop("_micros", "_block")
        )
