"""Collection cycle: fetch weather per city, write it to the landing zone, and publish it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from weatherstream.errors import EmptyKeyListError, raise_on_rejects
from weatherstream.functions.clock import to_micros
from weatherstream.plans import lookups, publishing
from weatherstream.scratch import materialise
from weatherstream.sources.landing import Landing, select_loaded_versions
from weatherstream.sources.service import WeatherService
from weatherstream.sources.tables import TableSpec, Partition, Table
from weatherstream.sources.topic import Topic


def load_no() -> Column:
    """Return a run's load number. Later runs have higher numbers and take precedence."""
    return to_micros(col("run_at"))


# One row per run and city. Serves as both the run's key list and its log of failed lookups.
LOOKUPS = TableSpec(
    "lookups",
    {
        "run_at": "timestamp_ntz",
        "city": "string",
        "country": "string",
        "calls": "bigint",
        "last_status": "int",
        "cause": "string",
        "object_key": "string",
    },
    [Partition("load_no", "bigint", load_no)],
)


@dataclass(frozen=True)
class CollectionRunner:
    """Runs collection cycles, processing any number of runs in a single pass over the data.

    `runs` is always a DataFrame of distinct `run_at` timestamps. In `strict` mode, a failed
    lookup or an invalid object raises an error instead of being recorded.
    """

    landing: Landing
    lookup_log: Table
    topic: Topic
    quarantine: Table
    strict: bool = False

    def fetch(
        self, cities: DataFrame, service: WeatherService, runs: DataFrame
    ) -> DataFrame:
        """Call `service` for every city, land valid responses, and log and return the results."""
        results = materialise(lookups.run_lookups(cities, service, runs))
        if self.strict:
            detail_columns = ["run_at", "city", "country", "cause"]
            raise_on_rejects(
                lookups.filter_failed_lookups(results),
                "city without weather",
                detail_columns,
            )
        successful = lookups.filter_successful_lookups(results)
        self.landing.put(
            successful.withColumns({"load_no": load_no(), "put_id": col("request_id")})
        )
        self.lookup_log.replace(results)
        return results.select(*LOOKUPS.columns)

    def publish(self, runs: DataFrame) -> DataFrame:
        """Publish each run's objects as of the end of that run, without calling the service."""
        results = self.lookup_log.read_around(runs)
        return self._publish(results, self.landing.versions(results), may_be_none=False)

    def publish_answered(self, runs: DataFrame) -> DataFrame:
        """Like `publish`, but having no successful lookups is an error only in strict mode."""
        results = self.lookup_log.read_around(runs)
        return self._publish(
            results, self.landing.versions(results), may_be_none=not self.strict
        )

    def cycle(
        self, cities: DataFrame, service: WeatherService, runs: DataFrame
    ) -> DataFrame:
        """Fetch and publish, then return city, object and message counts per run."""
        runs = materialise(runs)
        results = self.fetch(cities, service, runs)
        versions = self.landing.versions(results)
        published = self._publish(results, versions, may_be_none=not self.strict)
        message_counts = published.groupBy("run_at").agg(
            count("*").alias("messages_published")
        )
        report = runs.join(_lookup_totals(results, versions), "run_at", "left")
        return report.join(message_counts, "run_at", "left").fillna(0)

    def _publish(
        self, results: DataFrame, versions: DataFrame, may_be_none: bool
    ) -> DataFrame:
        successful = results.filter(col("object_key").isNotNull())
        key_list = successful.select(
            "run_at", "country", "object_key", load_no().alias("load_no")
        )
        objects = select_loaded_versions(versions, key_list)
        join_keys = ["object_key", "load_no"]
        try:
            return publishing.publish(
                key_list,
                objects,
                self.topic,
                self.quarantine,
                self.strict,
                on=join_keys,
            )
        except EmptyKeyListError:
            if may_be_none:
                return key_list
            raise


def _lookup_totals(results: DataFrame, versions: DataFrame) -> DataFrame:
    first_loads = versions.groupBy("object_key").agg(
        F.min("load_no").alias("first_load")
    )
    is_failed = col("object_key").isNull()
    return (
        results.groupBy("run_at", "object_key")
        .agg(count("*").alias("cities"))
        .join(first_loads, "object_key", "left")
        .groupBy("run_at")
        .agg(
            F.sum("cities").alias("cities_asked"),
            F.sum(when(is_failed, col("cities"))).alias("cities_failed"),
            count("object_key").alias("objects_written"),
            count_if(col("first_load") == load_no()).alias("objects_new"),
        )
    )
