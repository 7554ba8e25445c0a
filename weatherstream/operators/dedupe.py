"""Deduplicate rows by key, keeping the first or last in a given order.

Deduplication runs as an aggregation, so duplicates are combined before the shuffle and a hot key
cannot overload a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from weatherstream.operators.portions import aggregate_with_salting, estimate_task_count

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any `extras` aggregated over the key's rows.

    The `order` columns must be non-null, and rows that tie on key and order must be identical.
    """
    return _deduplicate(max_by, rows, keys, order, extras)


def keep_last_stored(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Apply `keep_last` to a stored table, with per-task memory independent of table size.

    The size is estimated first, and a large table is repartitioned before any sort or aggregation.
    """

    def keep_last_per_key(df: DataFrame) -> DataFrame:
        return keep_last(df, keys, order, *extras)

    return aggregate_with_salting(
        rows, estimate_task_count(rows), keys, keep_last_per_key, [*keys, *order]
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Like `keep_last`, but return the first row per key."""
    return _deduplicate(min_by, rows, keys, order, extras)


def _deduplicate(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extras: Sequence[Column],
) -> DataFrame:
    value_fields = [field for field in rows.schema if field.name not in keys]
    value_cols = [field.name for field in value_fields]
    grouped = rows.groupBy(*keys)
    if len(order) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width buffers allow hash aggregation; a struct needs pre- and post-shuffle sorts.
        deduped_df = grouped.agg(
            *[agg_func(name, order[0]).alias(name) for name in value_cols], *extras
        )
    else:
        sort_key = struct(*order) if len(order) > 1 else col(order[0])
        deduped_df = grouped.agg(
            agg_func(struct(*value_cols), sort_key).alias("_row"), *extras
        )
        deduped_df = deduped_df.select("*", "_row.*").drop("_row")
    return deduped_df.select(
        *rows.columns,
        *[name for name in deduped_df.columns if name not in rows.columns]
    )
