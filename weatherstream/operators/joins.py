"""Equi-joins that handle heavily skewed join keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from weatherstream.operators.frequent import frequent_items
from weatherstream.operators.portions import (
    MAX_HOT_KEYS,
    aggregate_with_salting,
    repartition_by_keys,
    estimate_size_bytes,
    estimate_task_count,
)
from weatherstream.scratch import materialise

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MIN_ROWS_PER_SHARD = 5_000
MAX_ROWS_PER_SHARD = 20_000_000
PAIRS_PER_SHARD = 1_000_000

# Four shards per core mitigate stragglers without over-replicating the other side of the join.
_SHARDS_PER_CORE = 4
_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df` to `lookup_df`, broadcasting it if small and using `salted_join` otherwise.

    The size limit is the session's broadcast threshold. Estimating the size of `lookup_df` takes
    an extra scan, so it should be stored, cached or materialised.
    """
    if _fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, salt_cols, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    skew_proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of `fact_df`.

    An extra pass over the join keys detects hot keys. Their rows are assigned to shards by
    `salt_cols`, and only the matching rows of `lookup_df` are replicated to every shard. The
    salt is a hash, so it is deterministic across task retries.

    If given, `skew_proxy_df` is scanned for hot keys instead. It is a cheaper table with a subset
    of the key columns, whose row counts per value match those of `fact_df` per full key.
    """
    key_df = fact_df.select(*keys) if skew_proxy_df is None else skew_proxy_df
    hot_keys = shard_counts(key_df, key_df.columns)
    key_hash = xxhash64(*key_df.columns)
    if not hot_keys:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in hot_keys.items())
    num_shards = coalesce(try_element_at(expr(f"map({map_entries})"), key_hash), lit(1))
    salted_df = fact_df.withColumn(
        "_shard", pmod(xxhash64(*salt_cols), num_shards).cast("int")
    )
    key_casts = {name: col(name).cast(fact_df.schema[name].dataType) for name in keys}
    replicated_df = lookup_df.withColumns(key_casts).withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_shard"], how).drop(
        "_shard"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that can have many rows on both sides. Each side is read twice.

    Small inputs can produce a very large output, which input sizes and row counts don't reveal,
    so output pairs are counted per key first. That count sets how many shards a key's `left` rows
    are salted across, and its `right` rows are replicated to each. Unmatched keys aren't shuffled.
    """
    keys, spark = list(keys), left.sparkSession
    max_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    counts = [
        df.groupBy(*keys).count().toDF(*keys, n)
        for df, n in ((left, "l"), (right, "r"))
    ]
    num_shards = least(
        ceil(col("l") / PAIRS_PER_SHARD * col("r")), "l", lit(max_shards)
    )
    plan_df = materialise(
        counts[0].join(counts[1], keys).select(*keys, num_shards.alias("_shards"))
    )
    extra_shards = plan_df.agg(F.sum(col("_shards") - 1)).first()[0] or 0
    # Extra partitions make it less likely that shards hash to the same partition.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 4 * min(
        extra_shards, max_shards
    )

    def assign_shards(df: DataFrame, shard: Column) -> DataFrame:
        sharded_df = lookup_join(df, plan_df, keys, df.columns).withColumn(
            "_shard", shard
        )
        return sharded_df.drop("_shards").repartition(tasks, *keys, "_shard")

    salted_df = assign_shards(left, pmod(xxhash64(*left.columns), "_shards"))
    replicated_df = assign_shards(right, explode(sequence(lit(0), col("_shards") - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_shard"]).drop("_shard")


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`. Expects one row per key in `df`.

    If the keys of `df` can be broadcast, `existing_df` is filtered to them to avoid shuffling the
    whole table. `df` is read several times, so it should be cached.
    """
    existing_df = existing_df.select(*keys)
    incoming_keys_df = df.select(*keys)
    if _fits_broadcast(incoming_keys_df):
        existing_df = existing_df.join(
            broadcast(incoming_keys_df), list(keys), "left_semi"
        )
    elif tasks := estimate_task_count(df, existing_df):
        existing_df = repartition_by_keys(
            aggregate_with_salting(existing_df, tasks, keys, DataFrame.distinct),
            tasks,
            keys,
        )
        return repartition_by_keys(df, tasks, keys).join(
            existing_df.hint("merge"), list(keys), "left_anti"
        )
    return df.join(existing_df.distinct(), list(keys), "left_anti")


def shard_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the shard count by key hash for keys with too many rows for a single task."""
    sketch_df = frequent_items(df, xxhash64(*keys), MAX_HOT_KEYS, 10 * MAX_HOT_KEYS)
    total, candidates = sketch_df.first() or (0, [])
    cores = df.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max(total / (_SHARDS_PER_CORE * cores), MIN_ROWS_PER_SHARD), MAX_ROWS_PER_SHARD
    )
    return {
        key: math.ceil(count / shard_size)
        for key, count in candidates
        if count > shard_size
    }


def _fits_broadcast(df: DataFrame) -> bool:
    setting = df.sparkSession.conf.get(BROADCAST_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold_bytes = int(number) * _BYTES_PER_UNIT[unit]
    return threshold_bytes >= 0 and estimate_size_bytes(df) <= threshold_bytes
