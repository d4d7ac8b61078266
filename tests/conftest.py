"""Shared fixtures: a local Spark session, and the test data folder."""

from __future__ import annotations

import os

import pytest

from claimlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="claimlens-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
