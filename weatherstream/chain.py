"""The end-to-end pipeline as a single job, from city files to the dashboard."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from weatherstream.deployment import Deployment
from weatherstream.functions.clock import utc_now
from weatherstream.plans import dashboard
from weatherstream.plans.cities import load_new_cities
from weatherstream.sources import files
from weatherstream.sources.service import WeatherService

_log = logging.getLogger(__name__)


def run_pipeline(
    deployment: Deployment,
    read_city_lines: Callable[[], DataFrame],
    service: WeatherService,
    runs: DataFrame,
    checkpoint_name: str,
) -> list[str]:
    """Run the pipeline stages in dependency order and return the names of those executed.

    Each stage writes a completion marker under `checkpoint_name`. Rerunning with the same name
    after an interruption resumes from the first stage without a marker.
    """
    spark = runs.sparkSession
    collection = deployment.collection

    def consume() -> None:
        consumer = deployment.consumer(
            deployment.topic.stream(spark), deployment.progress("readings")
        )
        consumer.append_to(deployment.readings).awaitTermination()

    stages: dict[str, Callable[[], object]] = {
        "cities": lambda: load_new_cities(
            read_city_lines(),
            deployment.cities,
            deployment.rejected_lines,
            deployment.settings.strict,
        ),
        "fetch": lambda: collection.fetch(deployment.cities.read(spark), service, runs),
        "publish": lambda: collection.publish_answered(runs),
        "consume": consume,
        "dashboard": lambda: dashboard.refresh(
            deployment.readings.read(spark), deployment.dashboard
        ),
    }
    executed_stages = []
    for stage, run_stage in stages.items():
        marker_path = deployment.settings.path(
            f"progress/chain/{checkpoint_name}/{stage}"
        )
        if not files.exists(spark, marker_path):
            _log.info("chain %s: starting stage %s", checkpoint_name, stage)
            run_stage()
            files.write_text(spark, marker_path, str(utc_now()))
            executed_stages.append(stage)
    return executed_stages
