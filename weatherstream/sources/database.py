"""JDBC tables in PostgreSQL or in a Derby database embedded in the Spark process.

Timestamps are read and written as ISO strings. Native JDBC timestamps are converted through the
JVM time zone, which shifts wall-clock times around daylight saving transitions.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherstream.operators.joins import drop_existing_keys
from weatherstream.schemas import (
    CITY_COLUMNS,
    CITY_KEY,
    CITY_MAX_LENGTHS,
    READING_COLUMNS,
    READING_MAX_LENGTHS,
    STORED_READING_COLUMNS,
)
from weatherstream.scratch import cached, is_single_process, materialise

_JDBC_DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}
_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "decimal(9,6)": "DECIMAL(9,6)",
    "timestamp_ntz": "TIMESTAMP",
}
_JDBC_BATCH_SIZE = 5_000
_EVENT_TIME_AS_VARCHAR = 'CAST("event_time" AS VARCHAR(26))'

# Derby measures strings in UTF-16 code units. This function lets a constraint count code points.
_DERBY_REPLACE_ALL = (
    "CREATE FUNCTION {name} (text VARCHAR(32672), pattern VARCHAR(8), by_what VARCHAR(8)) "
    "RETURNS VARCHAR(32672) LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL "
    "EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replacePattern'"
)
_DERBY_DROPPED_SQLSTATE = "08006"

# Disable the log file in the working directory, and preallocate IDs to avoid writer contention.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.language.sequence.preallocator": "100000",
}


@dataclass(frozen=True)
class DatabaseTable(ABC):
    """A JDBC table accessed through at most `connections` concurrent connections."""

    url: str
    table: str
    user: str = ""
    password: str = field(default="", repr=False)
    connections: int = 8

    def create_statements(self) -> list[str]:
        """Return the DDL statements that create the table."""
        create_sql = f"CREATE TABLE {self._quoted} ({', '.join(self._definitions())})"
        if self._is_derby:
            return [_DERBY_REPLACE_ALL.format(name=self._replace_all), create_sql]
        return [create_sql]

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        with self._connect(spark) as connection:
            if connection.getMetaData().getTables(None, None, self.table, None).next():
                return
            for statement in self.create_statements():
                connection.createStatement().execute(statement)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source and sink."""
        options = {
            "url": self.url,
            "driver": _JDBC_DRIVERS.get(self._vendor),
            "user": self.user,
            "password": self.password,
            # Let PostgreSQL implicitly cast string parameters bound to timestamp columns.
            "stringtype": "unspecified" if self._vendor == "postgresql" else None,
        }
        return {name: value for name, value in options.items() if value}

    def query(
        self, spark: SparkSession, statement: str, **options: object
    ) -> DataFrame:
        """Return the result of a SELECT statement pushed down to the database."""
        reader = spark.read.format("jdbc").options(
            **self.options(), fetchsize=_JDBC_BATCH_SIZE
        )
        # Disable predicate pushdown for Derby, which can't compare CLOBs.
        reader = reader.options(**options, pushDownPredicate=not self._is_derby)
        return reader.option("dbtable", f"({statement}) AS result").load()

    @abstractmethod
    def _definitions(self) -> list[str]:
        """Return the table's column and constraint definitions."""

    def _insert(self, df: DataFrame) -> None:
        writer = df.write.format("jdbc").mode("append").options(**self.options())
        writer.save(
            dbtable=self._quoted,
            numPartitions=self.connections,
            batchsize=_JDBC_BATCH_SIZE,
        )

    @property
    def _vendor(self) -> str:
        return self.url.split(":")[1]

    @property
    def _is_derby(self) -> bool:
        return self._vendor == "derby"

    @property
    def _quoted(self) -> str:
        return f'"{self.table}"'

    @property
    def _replace_all(self) -> str:
        return f'"{self.table}_replace_all"'

    def _column(
        self, name: str, data_type: str, max_length: int | None, is_key: bool = False
    ) -> str:
        if not self._is_derby:
            return f'"{name}" {f"VARCHAR({max_length})" if max_length else _SQL_TYPES[data_type]}'
        if data_type == "timestamp_ntz":
            # Even inside Derby, casting a timestamp to a string uses the JVM time zone.
            return f'"{name}" CLOB(26)'
        if not max_length:
            return f'"{name}" {_SQL_TYPES[data_type]}'
        # Spark binds null strings as CLOB for Derby, which a VARCHAR column rejects.
        varchar_expr = f'CAST("{name}" AS VARCHAR({2 * max_length}))'
        return (
            f'"{name}" {"VARCHAR" if is_key else "CLOB"}({2 * max_length}) '
            f'CHECK (LENGTH("{name}") <= {max_length} '
            f"OR LENGTH({self._replace_all}({varchar_expr}, '.', 'x')) <= {max_length})"
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        jvm = spark._jvm
        if self._vendor in _JDBC_DRIVERS:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(_JDBC_DRIVERS[self._vendor])
        credentials = (self.user, self.password) if self.user else ()
        connection = jvm.java.sql.DriverManager.getConnection(self.url, *credentials)
        try:
            yield connection
        finally:
            connection.close()


@dataclass(frozen=True)
class ReadingsDatabase(DatabaseTable):
    """The JDBC readings table, with a generated `id` and the 27 reading columns."""

    table: str = "weather_readings"

    def append(self, readings: DataFrame) -> None:
        """Insert `readings`, with one transaction per connection."""
        jdbc_readings = readings.withColumn(
            "event_time", col("event_time").cast("string")
        )
        self._insert(jdbc_readings.select(*READING_COLUMNS))

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read rows in parallel by `id` range, optionally only from local time `since` onward."""
        source_sql = self._quoted + (
            f" WHERE {self._time} >= '{since}'" if since else ""
        )
        bounds_sql = f'SELECT MIN("id") AS low, MAX("id") AS high FROM {source_sql}'
        min_id, max_id = self.query(spark, bounds_sql).first()
        columns = {name: f'"{name}"' for name in STORED_READING_COLUMNS}
        columns["event_time"] = f'{_EVENT_TIME_AS_VARCHAR} AS "event_time"'
        return self.query(
            spark,
            f"SELECT {', '.join(columns.values())} FROM {source_sql}",
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
        ).withColumn("event_time", col("event_time").cast("timestamp_ntz"))

    def hourly_totals(
        self, spark: SparkSession, gauge_after: datetime, pie_from: datetime
    ) -> DataFrame:
        """Compute counts and sums in one database query, without fetching individual readings.

        Rows are grouped by local hour `time`, `weathercode`, and whether they are after
        `gauge_after` (`on_gauge`) and at or after `pie_from` (`in_pie`).
        """
        group_columns = '"time", "weathercode", "on_gauge", "in_pie"'
        statement = f"""
            SELECT {group_columns}, COUNT(*) AS "rows", SUM("temperature_2m") AS "temp_sum",
                COUNT("temperature_2m") AS "temp_count", SUM("precipitation") AS "precipitation"
            FROM (
                SELECT SUBSTR({_EVENT_TIME_AS_VARCHAR}, 1, 13) AS "time",
                    CASE WHEN {self._time} > '{gauge_after}' THEN 1 ELSE 0 END AS "on_gauge",
                    CASE WHEN {self._time} >= '{pie_from}' THEN 1 ELSE 0 END AS "in_pie",
                    "weathercode", "temperature_2m", "precipitation"
                FROM {self._quoted}
            ) AS readings
            GROUP BY {group_columns}"""
        column_types = {
            "time": "timestamp_ntz",
            "on_gauge": "boolean",
            "in_pie": "boolean",
        }
        typed_columns = {
            name: col(name).cast(data_type) for name, data_type in column_types.items()
        }
        return self.query(spark, statement).withColumns(typed_columns)

    @property
    def _time(self) -> str:
        """SQL expression for `event_time` that can be compared with an ISO string."""
        return _EVENT_TIME_AS_VARCHAR if self._is_derby else '"event_time"'

    def _definitions(self) -> list[str]:
        columns = [
            self._column(name, data_type, READING_MAX_LENGTHS.get(name))
            for name, data_type in READING_COLUMNS.items()
        ]
        return ['"id" BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY', *columns]


@dataclass(frozen=True)
class CitiesDatabase(DatabaseTable):
    """A JDBC alternative to the file-based cities table, keyed by city and country."""

    table: str = "cities"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of all cities, checkpointed so that reuse doesn't refetch them."""
        typed_columns = [
            col(name).cast(data_type) for name, data_type in CITY_COLUMNS.items()
        ]
        cities = self.query(spark, f"SELECT * FROM {self._quoted}").select(
            *typed_columns
        )
        return materialise(cities.hint("rebalance"))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently insert the rows of `df` whose key is not yet in the table."""
        with cached(df):
            new_rows = drop_existing_keys(df, self.read(df.sparkSession), keys)
            self._insert(new_rows.select(*CITY_COLUMNS))

    def _definitions(self) -> list[str]:
        columns = [
            self._column(
                name, data_type, CITY_MAX_LENGTHS.get(name), is_key=name in CITY_KEY
            )
            for name, data_type in CITY_COLUMNS.items()
        ]
        key_columns = [f'"{name}"' for name in CITY_KEY]
        if self._is_derby:
            # Derby ignores trailing spaces in comparisons, so add the lengths to the primary key.
            columns += [
                f'{n}_length INT GENERATED ALWAYS AS (LENGTH("{n}"))' for n in CITY_KEY
            ]
            key_columns += [f"{name}_length" for name in CITY_KEY]
        return [*columns, f"PRIMARY KEY ({', '.join(key_columns)})"]


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[ReadingsDatabase]:
    """Create an embedded in-memory Derby database and drop it on exit.

    Requires a local session, because executors in other processes can't access the database.
    """
    if not is_single_process(spark):
        raise RuntimeError(
            "an in-process database needs a local session; configure a JDBC URL"
        )
    for name, value in _DERBY_PROPERTIES.items():
        spark._jvm.java.lang.System.setProperty(name, value)
    url = f"jdbc:derby:memory:weather_{uuid.uuid4().hex}"
    database = ReadingsDatabase(f"{url};create=true")
    database.create(spark)
    try:
        yield database
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
