"""A Bloom filter stored as a table, so it can scale beyond a single machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight
64-bit words and sets one bit in each. Building is an aggregation and probing is a join.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    xxhash64,
)

from weatherstream.operators.joins import lookup_join

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
FILTER_COLUMNS = {name: "bigint" for name in ("blocks", "block", *_WORD_COLUMNS)}


def build_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: int = 12
) -> DataFrame:
    """Build a filter over the distinct `keys`. 12 bits per key gives about 0.4% false positives."""
    hashes = df.select(xxhash64(*keys).alias("_hash"))
    cardinality = hashes.agg(hll_sketch_estimate(hll_sketch_agg("_hash"))).first()[0]
    num_blocks = math.ceil(cardinality * bits_per_key / (64 * len(_WORD_COLUMNS))) + 1
    return (
        hashes.groupBy(_block_index(num_blocks).alias("block"))
        .agg(
            *[bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)]
        )
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_filter(
    df: DataFrame,
    bloom_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a boolean `output_col`, false if the row's `keys` are definitely not in the filter."""
    first_row = bloom_df.select("blocks").first()
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    hashed_df = hashed_df.withColumn(
        "block", _block_index(first_row.blocks if first_row else 1)
    )
    bits_set = [
        col(word).bitwiseAND(_bit_mask(i)) != 0 for i, word in enumerate(_WORD_COLUMNS)
    ]
    might_contain = reduce(operator.and_, bits_set).eqNullSafe(True)
    joined_df = lookup_join(
        hashed_df, bloom_df.drop("blocks"), ["block"], salt_cols, "left"
    )
    return joined_df.select(*df.columns, might_contain.alias(output_col))


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("_hash"), lit(num_blocks))


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))")
