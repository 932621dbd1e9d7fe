"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest

from tripleflow.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripleflow-tests-")
    session = build_session("local[4]", "tripleflow-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
