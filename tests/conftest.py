"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests.support.tables import make_edge_case_catalogue, write_catalogue
from tunesift.session import build_session

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a 100-track catalogue."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a 1,000-track catalogue."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a 10,000-track catalogue."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a catalogue of edge cases and return its path."""
    return write_catalogue(tmp_path_factory.mktemp("odd"), **make_edge_case_catalogue())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a catalogue of empty tables and return its path."""
    return write_catalogue(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case catalogues."""
    return request.getfixturevalue(request.param)
