"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from effortbook.session import get_local_session
from effortbook.storage.tables import Store
from tests.odd_deliveries import write_deliveries, write_edge_case_deliveries
from tests.small_portfolio import write_small_portfolio


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic sample dataset of about 2,000 issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small dataset with nulls, duplicates, key conflicts, cycles and malformed JSON."""
    return write_edge_case_deliveries(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Path to a minimal dataset whose expected results can be computed by hand."""
    return write_small_portfolio(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_deliveries(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
