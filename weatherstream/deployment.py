"""The tables, topic, service and jobs of a deployment, built from its settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from weatherstream.plans.cities import CITIES, REJECTED_LINES
from weatherstream.plans.collection import LOOKUPS, CollectionRunner
from weatherstream.plans.publishing import REJECTED_OBJECTS
from weatherstream.plans.readings import READINGS
from weatherstream.settings import Settings
from weatherstream.sources.database import CitiesDatabase, ReadingsDatabase
from weatherstream.sources.landing import Landing
from weatherstream.sources.service import LiveService
from weatherstream.sources.tables import TableSpec, Table
from weatherstream.sources.topic import FolderTopic, KafkaTopic, Topic
from weatherstream.streaming.consumer import REJECTED_MESSAGES, Consumer
from weatherstream.streaming.runner import CheckpointConfig


@dataclass(frozen=True)
class Deployment:
    """Resolves paths and resources from settings. Nothing is read or created until a job runs."""

    settings: Settings

    @property
    def city_files(self) -> str:
        """The download directory for city files."""
        return self.settings.path(self.settings.city_files)

    @property
    def cities(self) -> Table | CitiesDatabase:
        """The cities table: a JDBC table if one is configured, otherwise file-based."""
        if self.settings.jdbc_cities_table:
            return CitiesDatabase(
                table=self.settings.jdbc_cities_table, **self._connection
            )
        return CITIES.at(self.settings.path(self.settings.cities_table))

    @property
    def rejected_lines(self) -> Table:
        """The quarantine table for city file lines that could not be loaded."""
        return self.quarantine(REJECTED_LINES)

    @property
    def landing(self) -> Landing:
        """The landing area."""
        return Landing(self.settings.path(self.settings.landing))

    @property
    def readings(self) -> Table:
        """The append-only readings table."""
        return READINGS.at(self.settings.path(self.settings.readings_table))

    @property
    def dashboard(self) -> str:
        """The directory containing the dashboard's panel tables."""
        return self.settings.path("dashboard")

    @property
    def topic(self) -> Topic:
        """The Kafka topic if servers are configured, otherwise a file-based topic."""
        settings = self.settings
        if settings.kafka_servers:
            return KafkaTopic(
                settings.kafka_servers, settings.topic, settings.consumer_group
            )
        return FolderTopic(settings.path(settings.topic))

    @property
    def service(self) -> LiveService:
        """The live weather service."""
        settings = self.settings
        return LiveService(
            settings.service_url,
            settings.service_connections,
            settings.requests_per_second,
        )

    @property
    def database(self) -> ReadingsDatabase:
        """The JDBC readings table."""
        return ReadingsDatabase(table=self.settings.jdbc_table, **self._connection)

    @property
    def collection(self) -> CollectionRunner:
        """The runner for the fetch-and-publish cycle."""
        return CollectionRunner(
            self.landing,
            self.table(LOOKUPS),
            self.topic,
            self.quarantine(REJECTED_OBJECTS),
            self.settings.strict,
        )

    def consumer(self, messages: DataFrame, checkpoint: CheckpointConfig) -> Consumer:
        """Create a consumer for the `messages` stream."""
        quarantine = self.quarantine(REJECTED_MESSAGES)
        return Consumer(messages, quarantine, checkpoint, self.settings.strict)

    def table(self, table_spec: TableSpec) -> Table:
        """Return the table for `table_spec` under the deployment's home directory."""
        return table_spec.at(self.settings.path(table_spec.name))

    def quarantine(self, table_spec: TableSpec) -> Table:
        """Return a quarantine table for rejected input."""
        return table_spec.under(self.settings.path("quarantine"))

    def models(self, name: str) -> str:
        """Return the directory containing a model's saved versions."""
        return self.settings.path(f"models/{name}")

    def progress(self, job: str, continuous: bool = False) -> CheckpointConfig:
        """Return the checkpoint config for a stream that runs continuously or drains the topic."""
        trigger_seconds = self.settings.trigger_seconds if continuous else None
        return CheckpointConfig(self.settings.path(f"progress/{job}"), trigger_seconds)

    @property
    def _connection(self) -> dict[str, object]:
        option_names = ("url", "user", "password", "connections")
        return {name: getattr(self.settings, f"jdbc_{name}") for name in option_names}
