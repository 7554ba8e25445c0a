"""Partition sizing based on the estimated in-memory size of the data.

Spark splits scans and shuffles by compressed size. Readings compress more than tenfold in Parquet,
so a task that sorts or groups one such partition may need gigabytes of memory.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, struct, xxhash64
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructType

from weatherstream.operators.frequent import frequent_items

BYTES_PER_TASK = 48 * 2**20
MAX_HOT_KEYS = 1_000

_ROW_OVERHEAD_BYTES = 16


def estimate_size_bytes(*dfs: DataFrame) -> int:
    """Estimate the total in-memory size of `dfs` from the data rather than table statistics."""
    size_dfs = [
        df.select(_row_size_bytes(struct(*df.columns), df.schema)) for df in dfs
    ]
    return (
        reduce(DataFrame.union, size_dfs).toDF("bytes").agg(F.sum("bytes")).first()[0]
        or 0
    )


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Return the number of tasks needed to process `dfs`, or None if one per core is enough.

    The inputs are scanned to estimate their size, so they should be stored, cached or materialised.
    """
    return _task_count_for_size(dfs[0].sparkSession, estimate_size_bytes(*dfs))


def estimate_tasks_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int | None, list[int]]:
    """Estimate the `tasks` and `hot_keys` for `aggregate_with_salting` in a single pass."""
    observation = Observation()
    row_bytes = _row_size_bytes(struct(*df.columns), df.schema)
    sized_df = df.select(*keys, row_bytes.alias("_bytes"))
    total, key_counts = _frequent_keys(
        sized_df.observe(observation, F.sum("_bytes").alias("bytes")), keys
    )
    # Spark may optimise away an empty plan, in which case no metrics are observed.
    tasks = _task_count_for_size(
        df.sparkSession, observation.get["bytes"] if total else 0
    )
    return tasks, _select_hot_keys(total, key_counts, tasks or 1)


def repartition_by_keys(
    df: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition `df` by `keys` into `tasks` partitions; a no-op if either is missing."""
    return df.repartition(tasks, *keys) if tasks and keys else df


def aggregate_with_salting(
    df: DataFrame,
    tasks: int | None,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    salt_cols: Sequence[str] = (),
    in_order: bool = False,
    hot_keys: list[int] | None = None,
) -> DataFrame:
    """Apply `agg_fn`, which must group by `keys`, to `df` across `tasks` balanced partitions.

    Unless `hot_keys` is given, an extra pass detects keys large enough to fill a task. Their rows
    are partially aggregated before the shuffle by key, either in their input partitions or after
    repartitioning by `salt_cols`. With `in_order`, the remaining keys are range partitioned, which
    takes one more pass.
    """
    if not tasks:
        return agg_fn(df)
    repartition = DataFrame.repartitionByRange if in_order else DataFrame.repartition
    if hot_keys is None:
        hot_keys = _select_hot_keys(*_frequent_keys(df, keys), tasks)
    if not hot_keys:
        return agg_fn(repartition(df, tasks, *keys))
    is_hot = xxhash64(*keys).isin(hot_keys)
    hot_agg_df = agg_fn(repartition_by_keys(df.filter(is_hot), tasks, salt_cols))
    return agg_fn(repartition(df.filter(~is_hot), tasks, *keys)).union(hot_agg_df)


def _task_count_for_size(spark: SparkSession, size: int) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(size / (cores * BYTES_PER_TASK))
    return waves * cores if waves > 1 else None


def _frequent_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, list[tuple[int, int]]]:
    """Return the total row count and (key hash, count) pairs for the most frequent keys."""
    sketch_df = frequent_items(df, xxhash64(*keys), MAX_HOT_KEYS, 10 * MAX_HOT_KEYS)
    # Avoid `first`, which would run several jobs to find this one row in the shuffle partitions.
    return next(iter(sketch_df.collect()), (0, []))


def _select_hot_keys(
    total: int, key_counts: list[tuple[int, int]], tasks: int
) -> list[int]:
    return [key for key, count in key_counts if count > total / tasks]


def _row_size_bytes(row: Column, schema: StructType) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema))
    for field in schema:
        if isinstance(field.dataType, StructType):
            size += _row_size_bytes(row[field.name], field.dataType)
        elif not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
            size += coalesce(octet_length(row[field.name].cast("string")), lit(0))
    return size
