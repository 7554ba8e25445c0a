"""Join a corpus with narrow lookup tables, avoiding a shuffle of the texts where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from weatherstream.operators.joins import estimate_size_bytes, salted_join

MAX_BROADCAST_BYTES = 16 * 2**20


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the materialised `lookup` is small enough, else salt hot keys."""
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how)
