"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from dwellmap.runtime import build_session
from dwellmap.sources.state import StateStore
from tests.awkward import write_edge_case_tables
from tests.samples import write_planted_topic_tables

pytest.register_assert_rewrite("tests.compare", "tests.quality")

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=10,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """A local SparkSession in a time zone with daylight saving time, to expose time zone bugs."""
    return build_session(
        "dwellmap tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Root directory of the test datasets at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_dir) -> str:
    """Path to a dataset large enough for meaningful topic modelling and sampling."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small dataset of mostly boundary values and malformed data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["realistic", "awkward"])
def folder(request) -> str:
    """Dataset path, parametrized over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    """Path to a dataset with four ground-truth reader clusters."""
    return write_planted_topic_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def store(spark, tmp_path) -> StateStore:
    """An empty state store."""
    return StateStore(spark, str(tmp_path / "state"))
