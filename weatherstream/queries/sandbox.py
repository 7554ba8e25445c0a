"""An empty, isolated deployment for a single query run."""

from pyspark.sql import SparkSession

from weatherstream.deployment import Deployment
from weatherstream.scratch import scratch_folder
from weatherstream.settings import Settings


def create_sandbox(spark: SparkSession, prefix: str) -> Deployment:
    """Create a deployment with a file-based topic in a new scratch directory."""
    return Deployment(Settings(home=scratch_folder(spark, prefix)))
