"""Shared fixtures: one local Spark session, the test-data folder, small-frame helpers."""

from __future__ import annotations

import os
import tempfile

import pytest

from chatpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="chatpulse-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    """A fresh scratch folder for tables and checkpoints written by one test."""
    return tempfile.mkdtemp(prefix="chatpulse-test-")
