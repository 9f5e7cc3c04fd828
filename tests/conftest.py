"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from courierlake.session import build_session

    session = build_session("local[*]", 8, app="courierlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courierlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    """sf0.01, then the odd tables (nulls, repeated rows and keys) when they sit beside it."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="courierlake-test-")
