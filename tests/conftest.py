"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests import support

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers started by Spark import the library from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.environ.get("PYTHONPATH")) if p
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="verdant-tests-")
    session = support.make_spark(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return support.data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return support.data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return support.data_dir("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return support.duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return support.duck(odd)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="verdant-case-")
