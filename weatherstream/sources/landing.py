"""The landing area: a versioned object store for raw documents.

One file per object would create millions of small files a day, so objects are rows of a Parquet
table partitioned by the date in their key. As in a versioned bucket, a put appends a version and
a read returns the latest. A load therefore writes only its own objects and can't corrupt others.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, instr, substr, unix_micros

from weatherstream.functions.object_keys import parse_key_date
from weatherstream.operators.dedupe import keep_last, keep_last_stored
from weatherstream.sources.tables import TableSpec, Partition

OBJECT_COLUMNS = {"object_key": "string", "put_id": "bigint", "body_text": "string"}
BY_KEY_DATE = Partition(
    "landing_date", "date", lambda: parse_key_date(col("object_key"))
)

_OBJECT_VERSIONS = TableSpec(
    "landing", {**OBJECT_COLUMNS, "load_no": "bigint"}, [BY_KEY_DATE]
)


def get_current_objects(puts: DataFrame) -> DataFrame:
    """Return the latest object (highest `put_id`) for each key in a log of puts."""
    return keep_last_stored(puts.select(*OBJECT_COLUMNS), ["object_key"], ["put_id"])


def read_object_files(spark: SparkSession, bucket: str) -> DataFrame:
    """Read a bucket with one JSON file per key as a log of puts."""
    objects = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(f"{bucket.rstrip('/')}/landing")
    )
    marker = f"/{bucket.rstrip('/').rsplit('/', 1)[-1]}/landing/"
    key_start = instr("path", marker) + len(marker) - len("landing/")
    return objects.select(
        substr("path", key_start).alias("object_key"),
        unix_micros("modificationTime").alias("put_id"),
        col("content").cast("string").alias("body_text"),
    )


class Landing:
    """The landing area stored at `location`."""

    def __init__(self, location: str) -> None:
        self._table = _OBJECT_VERSIONS.at(location)

    def put(self, objects: DataFrame) -> None:
        """Store `objects` (`object_key`, `load_no`, `put_id`, `body_text`).

        A later load supersedes earlier ones for the keys it contains; within a load, the highest
        `put_id` per key is kept. Rerunning a load is a no-op.
        """
        objects = objects.select(*_OBJECT_VERSIONS.columns)
        latest_puts = keep_last(objects, ["object_key", "load_no"], ["put_id"])
        self._table.insert_missing(latest_puts, ["object_key", "load_no", "put_id"])

    def objects(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the latest version of each object, optionally only from the `days` partitions."""
        if days is None:
            return _get_latest_versions(self._table.read(spark))
        return _get_latest_versions(self._table.read_partitions(spark, days))

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the latest object per `object_key` in `keys`, reading only their partitions."""
        lookup_keys = keys.select("object_key").distinct()
        return _get_latest_versions(
            self._table.read_around(keys).join(lookup_keys, "object_key", "left_semi")
        )

    def versions(self, keys: DataFrame) -> DataFrame:
        """Return all object versions in the date partitions of `keys`, without listing others."""
        return self._table.read_around(keys)

    def drop_replaced(self, spark: SparkSession, days: Sequence[date]) -> None:
        """Compact the `days` partitions, keeping only the latest version of each object."""
        for day in days:
            self._table.rewrite_partition(spark, day, _get_latest_versions)


def select_loaded_versions(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest version per `object_key` and `load_no` in the load range of `entries`.

    Parquet statistics let the scan skip files outside that range.
    """
    min_load_no, max_load_no = entries.agg(F.min("load_no"), F.max("load_no")).first()
    versions_in_range = versions.filter(
        col("load_no").between(min_load_no, max_load_no)
    )
    return keep_last(versions_in_range, ["object_key", "load_no"], ["put_id"])


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_last(versions, ["object_key"], ["load_no", "put_id"])
