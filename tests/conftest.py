"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from firsttry.session import build_session
from firsttry.settings import BROADCAST_BYTES
from tests.awkward_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a time zone far from UTC, since results must not depend on it."""
    settings = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Path to the medium-sized sample tables."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to the smallest sample tables."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Path to small tables of edge-case values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """A function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(settings: dict):
        for setting, value in settings.items():
            name = getattr(setting, "name", setting)
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths by disabling partition coalescing and broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            BROADCAST_BYTES: 0,
        }
    )
