"""Shared fixtures: one local session for the whole run and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from storymetrics.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="storymetrics-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storymetrics-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
