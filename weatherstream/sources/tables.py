"""Parquet tables with a declared schema, and write operations for rerunnable jobs.

A table supports one writer at a time and can be read with any Parquet reader.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from weatherstream.operators.joins import drop_existing_keys
from weatherstream.schemas import Columns, ddl
from weatherstream.scratch import cached
from weatherstream.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Swap target that selects dynamic partition overwrite instead of a single named partition.
_DYNAMIC_PARTITIONS = "*"


@dataclass(frozen=True)
class Partition:
    """A partition column, either computed by `derive` or taken from the existing column `name`."""

    name: str
    kind: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return (self.derive() if self.derive else col(self.name)).cast(self.kind)


def partition_by_day(time_col: str, name: str = "day") -> Partition:
    """Partition by the calendar date of `time_col`."""
    return Partition(name, "date", lambda: col(time_col))


# One partition per load, so rerunning a load overwrites it.
BY_LOAD = Partition("load_id", "string")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning, independent of its location.

    Partition columns not listed in `columns` only affect the file layout and are not read back.
    A table with string length `limits` is registered in the session catalog, which enforces them.

    Writes to a `packed` table are rebalanced into a few evenly sized files. Tables whose input
    is already well partitioned skip that shuffle. Spark estimates size from compressed bytes,
    which underestimates partitions with many duplicates; `lanes` is the number of hash buckets
    each partition is split into beforehand.
    """

    name: str
    columns: Columns
    partitions: Sequence[Partition] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    packed: bool = True
    lanes: int = 1

    def at(self, location: str) -> "Table":
        """Return the table with this spec at `location`."""
        return Table(self, location.rstrip("/"))

    def under(self, parent_dir: str) -> "Table":
        """Return the table with this spec at `<parent_dir>/<name>`."""
        return self.at(f"{parent_dir.rstrip('/')}/{self.name}")

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    @property
    def stored_columns(self) -> Columns:
        """The physical schema: data columns followed by partition columns."""
        partition_cols = {
            partition.name: partition.kind for partition in self.partitions
        }
        return {
            **{
                n: dtype for n, dtype in self.columns.items() if n not in partition_cols
            },
            **partition_cols,
        }


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. A table that was never written reads as empty."""

    layout: TableSpec
    location: str

    @property
    def sql_name(self) -> str:
        """The catalog name used for a table with string length limits."""
        return f"{self.layout.name}_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"

    def create(self, spark: SparkSession) -> None:
        """Create the table if it doesn't exist; string length limits become VARCHAR types."""
        files.ensure_dir(spark, self.location)
        if self.layout.limits and not spark.catalog.tableExists(self.sql_name):
            self._declare(spark)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table directory exists."""
        return files.exists(spark, self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the table."""
        return self._scan(spark, [self.location] if self.exists(spark) else [])

    def read_partitions(
        self, spark: SparkSession, values: Iterable[object]
    ) -> DataFrame:
        """Read the top-level partitions with these `values`, without listing files in others."""
        paths = {f"{self.location}/{self._folder_name(value)}" for value in values}
        return self._scan(spark, [path for path in paths if files.exists(spark, path)])

    def read_from(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read the daily partitions on or after `start_date`, without listing files in others."""
        date_dirs = self._folder_names(spark) - {self._folder_name(None)}
        selected_dirs = [
            name for name in date_dirs if name >= self._folder_name(start_date)
        ]
        return self._scan(spark, [f"{self.location}/{name}" for name in selected_dirs])

    def read_around(
        self, df: DataFrame, affected_partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the existing rows of the top-level partitions that `df` maps to.

        Scans `df` for the partition values unless they are passed as `affected_partitions`.
        """
        spark = df.sparkSession
        if not self.layout.partitions or not self.exists(spark):
            return self.read(spark)
        return self.read_partitions(
            spark,
            (
                self._touched_by(df)
                if affected_partitions is None
                else affected_partitions
            ),
        )

    def read_beyond(
        self, spark: SparkSession, affected_partitions: Iterable[object]
    ) -> DataFrame:
        """Read the rows outside `affected_partitions`; the complement of `read_around`."""
        if not self.layout.partitions:
            return self.layout.no_rows(spark)
        other_dirs = self._folder_names(spark) - {
            self._folder_name(value) for value in affected_partitions
        }
        return self._scan(spark, [f"{self.location}/{name}" for name in other_dirs])

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.recover(df.sparkSession)
        self._write(df, "append")

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions that `df` maps to, or the whole table if it is unpartitioned.

        Set `arranged` to skip the shuffle when `df` is already evenly distributed, with few
        table partitions per task.
        """
        self.recover(df.sparkSession)
        self._write(df, "overwrite", arranged)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of `df` whose key is not yet in the table. Idempotent."""
        self.recover(df.sparkSession)
        if not self.exists(df.sparkSession):
            self.append(df)
            return
        with cached(df):
            self.append(drop_existing_keys(df, self.read_around(df), keys))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same key. Key matching is null-safe."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[name].eqNullSafe(updates_df[name]) for name in keys
            ]
            unchanged_df = existing_df.join(updates_df, join_condition, "left_anti")
            return unchanged_df.unionByName(updates_df.select(*existing_df.columns))

        self.merge(df, apply_updates)

    def delete(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows that match `df` on `keys`, rewriting one partition at a time."""
        for value in self._touched_by(df):
            self.rewrite_partition(
                df.sparkSession,
                value,
                lambda existing_df: existing_df.join(df, list(keys), "left_anti"),
            )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        with_untouched: bool = False,
    ) -> DataFrame:
        """Rewrite the affected partitions as `merge_fn(existing_df, updates_df)`.

        Returns the merged rows with any extra columns; the result is valid until the next merge.
        `with_untouched` adds the rows of all other partitions, with nulls in the extra columns.
        """
        spark = updates_df.sparkSession
        self.recover(spark)
        if not self.exists(spark):
            merged_df = merge_fn(self.layout.no_rows(spark), updates_df)
            self.replace(merged_df)
            return merged_df
        with cached(updates_df):
            affected_partitions = (
                self._touched_by(updates_df) if self.layout.partitions else []
            )
            existing_df = self.read_around(updates_df, affected_partitions)
            merged_df = self._swap_in(
                merge_fn(existing_df, updates_df), _DYNAMIC_PARTITIONS
            )
        if with_untouched:
            return self.read_beyond(spark, affected_partitions).unionByName(
                merged_df, allowMissingColumns=True
            )
        return merged_df

    def rewrite_partition(
        self,
        spark: SparkSession,
        value: object,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to one top-level partition and overwrite it, compacting its files."""
        self.recover(spark)
        partition_dir = self._folder_name(value)
        if files.exists(spark, f"{self.location}/{partition_dir}"):
            self._swap_in(
                transform(self.read_partitions(spark, [value])), partition_dir
            )

    def recover(self, spark: SparkSession) -> None:
        """Complete an interrupted merge or rewrite. Called before every write."""
        if target := files.read_text(spark, self._staging("pending")):
            self._finish_swap(spark.read.parquet(self._staging("rows")), target)

    def _swap_in(self, df: DataFrame, target: str) -> DataFrame:
        """Overwrite `target` via staging, since `df` derives from it and the swap isn't atomic."""
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self._staging("rows"))
        files.write_text(spark, self._staging("pending"), target)
        staged_df = spark.read.schema(df.schema).parquet(self._staging("rows"))
        self._finish_swap(staged_df, target)
        return staged_df

    def _finish_swap(self, staged_df: DataFrame, target: str) -> None:
        if target == _DYNAMIC_PARTITIONS:
            self._write(staged_df, "overwrite")
        else:
            top_col, *nested_cols = self._partition_names
            writer = (
                self._as_stored(staged_df)
                .drop(top_col)
                .hint("rebalance")
                .write.partitionBy(*nested_cols)
            )
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.parquet(f"{self.location}/{target}")
        files.write_text(staged_df.sparkSession, self._staging("pending"), "")

    def _staging(self, name: str) -> str:
        return f"{self.location}.staging/{name}"

    @property
    def _partition_names(self) -> list[str]:
        return [partition.name for partition in self.layout.partitions]

    def _touched_by(self, df: DataFrame) -> list[str | None]:
        """Return the distinct top-level partition values of `df`."""
        value = self.layout.partitions[0].value().alias("value")
        values_df = df.select(value).distinct().select(col("value").cast("string"))
        return [row.value for row in values_df.collect()]

    def _folder_name(self, value: object) -> str:
        return f"{self.layout.partitions[0].name}={_NULL_PARTITION if value is None else value}"

    def _folder_names(self, spark: SparkSession) -> set[str]:
        prefix = self._folder_name("")
        return {
            name
            for name in files.list_dir(spark, self.location)
            if name.startswith(prefix)
        }

    def _declare(self, spark: SparkSession) -> None:
        varchar_cols = {
            name: f"varchar({limit})" for name, limit in self.layout.limits.items()
        }
        columns = ddl({**self.layout.stored_columns, **varchar_cols})
        partition_cols = ", ".join(self._partition_names)
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
            + f"LOCATION '{location}'"
        )
        if partition_cols and files.list_dir(spark, self.location):
            spark.catalog.recoverPartitions(self.sql_name)

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.layout.no_rows(spark)
        reader = spark.read.schema(ddl(self.layout.stored_columns))
        df = reader.option("basePath", self.location).parquet(*paths)
        return df.select(*self.layout.columns)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        spec = self.layout
        if spec.partitions:
            df = df.withColumns(
                {partition.name: partition.value() for partition in spec.partitions}
            )
        cast_exprs = [
            f"CAST(`{name}` AS {dtype})" for name, dtype in spec.stored_columns.items()
        ]
        return df.selectExpr(*cast_exprs)

    def _packed(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition or hash bucket uses one task and large ones split."""
        if self.layout.lanes == 1:
            return df.hint("rebalance", *self._partition_names)
        salted_df = df.withColumn(
            "_lane", pmod(F.hash(*df.columns), lit(self.layout.lanes))
        )
        return salted_df.hint("rebalance", *self._partition_names, "_lane").drop(
            "_lane"
        )

    def _write(self, df: DataFrame, mode: str, arranged: bool = False) -> None:
        df = self._as_stored(df)
        partition_cols = self._partition_names
        needs_rebalance = self.layout.packed and not arranged
        writer = (self._packed(df) if needs_rebalance else df).write.mode(mode)
        if self.layout.limits:
            self.create(df.sparkSession)
            writer.insertInto(self.sql_name)
        else:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_cols
            )
            writer.parquet(self.location)
