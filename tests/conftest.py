"""Shared fixtures: one local Spark session and the folder of table sets (TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from addrweave.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="addrweave-tests", shuffle_partitions=8,
                      extra={"spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="addrweave-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys (beside the sf folders)."""
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd table set beside the sf folders")
    return d
