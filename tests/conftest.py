"""Shared fixtures: one local Spark session and the folder holding the sf0.001, sf0.01 and sf0.1
table sets, given by the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app="tessera-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tessera-test-")
