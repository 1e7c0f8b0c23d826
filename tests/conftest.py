"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and optionally ``odd``, a small copy with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Local mode runs every task in this JVM; the default 1 GB heap slows long sessions.
    return build_session("local[*]", app="quarry-tests", shuffle_partitions=8,
                         extra={"spark.driver.memory": "4g"})


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
