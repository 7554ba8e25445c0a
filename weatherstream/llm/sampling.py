"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, total_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` of roughly `total_rows` rows by hashing `key`.

    A prefilter reduces the input to about twice the sample size. Without it, every task would
    send its own top `max_rows` rows to the single task that applies the global limit.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows).orderBy(hash_bucket, key).limit(max_rows)
    )
