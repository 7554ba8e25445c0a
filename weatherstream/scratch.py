"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory that all nodes share for intermediate results.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local sessions fall back to a
    temporary directory when the setting is missing.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weatherstream-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/weatherstream/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
