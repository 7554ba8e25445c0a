"""Find the approximate top-k values of a column, using memory independent of its cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

_MERGE_GROUPS = 1_000


def frequent_items(df: DataFrame, item: Column, k: int, sketch_size: int) -> DataFrame:
    """Return one row with the exact `total` and up to `k` `frequent` items; none for empty input.

    Each entry has an `item` and its estimated `count`. Each task builds a sketch with at least
    `sketch_size` counters. Sketches are merged in two stages so no single task receives them all.
    """
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {k})"
    )
    return (
        df.select(
            item.alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(item, {sketch_size})").alias("sketch"),
        )
        # Without a grouping key, Spark also runs the merge on empty partitions, where it fails.
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), expr(top_k_expr).alias("frequent"))
        .select("total", "frequent")
    )
