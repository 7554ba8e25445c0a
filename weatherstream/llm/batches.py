"""Helpers for the Arrow batches that tasks receive and return."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]
Item = TypeVar("Item")

_ROWS_PER_CONVERSION = 256
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_VALUE = 32


def select_texts(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and `text`. A null text is empty, and bytes that aren't UTF-8 are U+FFFD."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Rows], schema: str
) -> DataFrame:
    """Run `work` on the batches of each partition; it yields tuples that fit `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for rows in batch_by_size(work(batches), _estimate_row_bytes, _BYTES_PER_BATCH):
            columns = [
                pa.array(c, field.type) for c, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return frame.mapInArrow(run, schema)


def map_rows(frame: DataFrame, work: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through `work` as tuples, holding few of them at a time."""
    return map_batches(frame, lambda batches: work(_iter_rows(batches)), schema)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive `items` in lists that end as soon as their sizes reach `limit`."""
    bundle, filled = [], 0
    for item in items:
        bundle.append(item)
        filled += size(item)
        if filled >= limit:
            yield bundle
            bundle, filled = [], 0
    if bundle:
        yield bundle


def slice_batches(batches: Batches, size: int) -> Batches:
    """The same rows in batches of about `size` bytes at most, judged by their mean size."""
    for batch in batches:
        rows = max(1, math.ceil(len(batch) / (1 + batch.nbytes // size)))
        yield from (batch.slice(first, rows) for first in range(0, len(batch), rows))


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions `start, start + 1, ...` of the given spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _iter_rows(batches: Batches) -> Rows:
    for batch in batches:
        for first in range(0, len(batch), _ROWS_PER_CONVERSION):
            part = batch.slice(first, _ROWS_PER_CONVERSION)
            yield from zip(*(column.to_pylist() for column in part.columns))


def _estimate_row_bytes(row: tuple[Any, ...]) -> int:
    size = _BYTES_PER_VALUE * len(row)
    for value in row:
        if isinstance(value, (str, bytes)):
            size += len(value)
        elif isinstance(value, (list, np.ndarray)):
            size += 8 * len(value)
    return size
