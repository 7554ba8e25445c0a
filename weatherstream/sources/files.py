"""File operations missing from Spark's readers and writers, for any Hadoop file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_PER_CORE = 128 * 2**20


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so it resolves identically on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file in `folder` that matches the glob `pattern`."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return {
        status.getPath().getName(): status.getLen() for status in fs.globStatus(path)
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory unless the path already exists."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a file written by `write_text`, or return None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for this cluster."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def stream_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a growing directory of Parquet files, or a single file, as a stream, oldest first.

    A backlog is processed in micro-batches limited by `get_max_batch_bytes`.
    """
    ensure_dir(spark, location)
    fs, path = _get_fs_and_path(spark, location)
    if fs.getFileStatus(path).isFile():
        # The file source only accepts directories and glob patterns.
        location = f"{path.getParent().toString()}/{{{path.getName()}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    return reader.parquet(location)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
