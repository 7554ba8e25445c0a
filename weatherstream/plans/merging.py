"""Idempotent merges into keyed tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_filter,
    struct,
    try_element_at,
    when,
)

from weatherstream.operators.portions import repartition_by_keys, estimate_task_count
from weatherstream.sources.tables import Table

# Tracks, for each aggregate row, the last increment applied from each source.
INCREMENT_COLUMNS = {"increments": "map<string, bigint>"}


class IncrementId(NamedTuple):
    """Identifies an increment. Per `source`, increments must first be applied in `number` order."""

    source: str
    number: int = 0


def upsert_with_report(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `table` and return every table row with its merge action.

    `action` is `inserted`, `updated`, `unchanged` (equal on both sides) or `kept` (the source row
    is missing, or older according to `version_columns`). `changed_columns` lists the columns an
    update modified. Partitions without source rows are neither shuffled nor rewritten.
    """
    value_columns = [name for name in table.layout.columns if name not in keys]
    compared_columns = [name for name in value_columns if name not in version_columns]
    old, new = col("old"), col("new")

    def select_fields(row: Column, names: Sequence[str]) -> Column:
        return struct(*[row[name].alias(name) for name in names])

    is_outdated = old.isNotNull() & (
        select_fields(new, version_columns) < select_fields(old, version_columns)
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(
            select_fields(old, compared_columns)
            == select_fields(new, compared_columns),
            "unchanged",
        )
        .otherwise("updated")
    )
    changed_names = [
        when(~old[name].eqNullSafe(new[name]), name) for name in compared_columns
    ]
    changed_columns = when(action == "updated", concat_ws(",", *changed_names))

    def apply_upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
        num_tasks = estimate_task_count(target, updates)
        target = repartition_by_keys(target, num_tasks, keys)
        updates = repartition_by_keys(updates, num_tasks, keys)
        return (
            target.select(*keys, struct(*value_columns).alias("old"))
            .join(
                updates.select(*keys, struct(*value_columns).alias("new")),
                list(keys),
                "full",
            )
            .withColumn("new", when(~is_outdated, new))
            .withColumn("row", coalesce(new, old))
            .withColumns({"action": action, "changed_columns": changed_columns})
            .select(*keys, "row.*", "action", "changed_columns")
        )

    merged = table.merge(
        source.select(*table.layout.columns), apply_upsert, with_untouched=True
    )
    return merged.fillna({"action": "kept"})


def plus(a: Column, b: Column) -> Column:
    """Add two partial sums. If one is null because it had no input values, return the other."""
    return coalesce(a + b, a, b)


def merge_totals(
    table: Table,
    increment: DataFrame,
    increment_id: IncrementId,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]],
    derived_columns: Mapping[str, Column],
) -> None:
    """Merge an `increment` with one row per key into a table of running aggregates.

    `combiners` maps each aggregate column to a function that combines its stored and new values.
    Each row tracks the last increment applied per source, so a full or partial replay is not
    double-counted. `derived_columns` are recomputed from the updated aggregates.
    """
    source, number = map(lit, increment_id)
    is_applied = (try_element_at("increments", source) >= number).eqNullSafe(True)
    source_entry = create_map(source, number.cast("bigint"))
    other_entries = map_filter("increments", lambda key, _: key != source)
    updated_increments = coalesce(map_concat(other_entries, source_entry), source_entry)
    merged_columns = {
        **{name: coalesce(name, f"new.{name}") for name in keys},
        **{
            name: combine(col(name), col("new")[name])
            for name, combine in combiners.items()
        },
        "increments": when(col("new").isNull(), col("increments")).otherwise(
            updated_increments
        ),
    }

    def apply_increment(target: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [col(name).eqNullSafe(col("new")[name]) for name in keys]
        return (
            target.join(
                updates.select(struct(*keys, *combiners).alias("new")),
                join_condition,
                "full",
            )
            .withColumn("new", when(~is_applied, col("new")))
            .withColumns(merged_columns)
            .withColumns(dict(derived_columns))
            .drop("new")
        )

    table.merge(increment, apply_increment)
