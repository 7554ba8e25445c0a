"""A recorded dataset: a directory with one Parquet table per ingestion stage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weatherstream import schemas
from weatherstream.sources import files
from weatherstream.sources.replay import Replay
from weatherstream.sources.service import RecordedService

TABLES = {
    "city_file_lines": schemas.CITY_LINE_COLUMNS,
    "cities": schemas.CITY_COLUMNS,
    "api_responses": schemas.CALL_COLUMNS,
    "landing_puts": schemas.PUT_COLUMNS,
    "topic_messages": schemas.MESSAGE_COLUMNS,
    "weather_readings": schemas.STORED_READING_COLUMNS,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables under `folder`, each a Parquet file or directory."""

    spark: SparkSession
    folder: str

    def city_lines(self) -> DataFrame:
        """Read the lines of the downloaded city files."""
        return _repartition_if_needed(
            self._read("city_file_lines"), "file_id", "line_no"
        )

    def cities(self) -> DataFrame:
        """Read the cities that were stored before the city files arrived."""
        return self._read("cities")

    def calls(self) -> DataFrame:
        """Read the recorded weather API calls."""
        return self._read("api_responses")

    def runs(self) -> DataFrame:
        """Return the distinct collection run timestamps of the recorded API calls."""
        return self.calls().select("run_at").distinct()

    def service(self) -> RecordedService:
        """Return a weather service that replays the recorded responses."""
        return RecordedService(_repartition_if_needed(self.calls()))

    def puts(self) -> DataFrame:
        """Read the log of writes to the landing area."""
        return _repartition_if_needed(self._read("landing_puts"), "put_id")

    def put_replay(self) -> Replay:
        """Return a replay of the landing area writes in timestamp order."""
        return Replay(self._read("landing_puts"), ["put_at", "put_id"])

    def messages(self) -> DataFrame:
        """Read the topic log."""
        return _repartition_if_needed(
            self._read("topic_messages"), "partition_no", "offset_no"
        )

    def message_stream(self) -> DataFrame:
        """Read the topic log as a stream, with no ordering guarantee."""
        table = "topic_messages"
        stream = files.stream_parquet(
            self.spark, self._location(table), schemas.ddl(TABLES[table])
        )
        if _is_underpartitioned(self._read(table)):
            return _repartition_by_key(stream, ["partition_no", "offset_no"])
        return stream

    def message_replay(self, order: Sequence[str] = schemas.SENDING_ORDER) -> Replay:
        """Return a replay of the topic log, sorted by the `order` columns."""
        return Replay(self._read("topic_messages"), order)

    def readings(self) -> DataFrame:
        """Read the stored readings, including their IDs."""
        return self._read("weather_readings")

    def _location(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(TABLES[table])).parquet(
            self._location(table)
        )


def _repartition_if_needed(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition `df` if it has too few partitions; parsing costs far more than the shuffle."""
    return _repartition_by_key(df, key_columns) if _is_underpartitioned(df) else df


def _is_underpartitioned(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_columns)
