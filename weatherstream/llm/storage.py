"""Helpers for reading and writing tables and files on shared storage."""

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from weatherstream.scratch import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUFFER_BYTES = 2**20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` as a table in the shared scratch directory and read it back.

    This truncates the lineage like a checkpoint, but the table is compressed and columnar.
    """
    return write_table(df, scratch_folder(df.sparkSession, purpose))


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as Parquet to a new `location` and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def new_file(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so a task retry safely overwrites it."""
    filesystem, path = _resolve_filesystem(location)
    directory, filename = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_seekable(location: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def open_stream(location: str) -> Iterator[BinaryIO]:
    """Open a file for sequential reads, transparently decompressing `.gz` files."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as raw:
        yield gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)
