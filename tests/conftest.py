"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from weatherstream.deployment import Deployment
from weatherstream.operators import components, joins, local_medians, portions
from weatherstream.session import build_session
from weatherstream.settings import Settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession whose session and JVM time zones use DST, to expose time zone bugs."""
    session = build_session(
        "weatherstream-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Madrid",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the recorded datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Generate the edge-case dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write(data_dir)
    return data_dir


@pytest.fixture
def limit_broadcasts(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the session's broadcast threshold, restoring it after the test."""
    original_threshold = spark.conf.get(joins.BROADCAST_SETTING)
    yield partial(spark.conf.set, joins.BROADCAST_SETTING)
    spark.conf.set(joins.BROADCAST_SETTING, original_threshold)


@pytest.fixture
def as_if_large(
    monkeypatch: pytest.MonkeyPatch, limit_broadcasts: Callable[[int], None]
) -> None:
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    limit_broadcasts(-1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 2)
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 50)
    monkeypatch.setattr(joins, "PAIRS_PER_SHARD", 20)
    monkeypatch.setattr(local_medians, "POINTS_PER_SHARD", 3)
    monkeypatch.setattr(local_medians, "PAIRS_PER_STEP", 20)
    monkeypatch.setattr(portions, "BYTES_PER_TASK", 2**14)


@pytest.fixture
def site(tmp_path: Path) -> Deployment:
    """Return an empty deployment."""
    return Deployment(Settings(home=str(tmp_path / "home")))


@pytest.fixture
def strict_site(tmp_path: Path) -> Deployment:
    """Return an empty deployment in strict mode, where jobs fail on invalid input."""
    return Deployment(Settings(home=str(tmp_path / "strict"), strict=True))
