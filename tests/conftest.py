"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from hirelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hirelens-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalised(rows):
    """Rows as sorted tuples, floats rounded to 6 places, for comparison."""
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
