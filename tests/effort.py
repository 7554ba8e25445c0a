"""Instrumentation for counting the rows that a Spark job reads."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an instrumented `df` and a function that reports the number of rows read so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return (
        df.filter(udf(count_row, "boolean").asNondeterministic()()),
        lambda: rows_read.value,
    )
