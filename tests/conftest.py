"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import shutil
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from ticketlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="ticketlake-tests-")
    session = build_session(
        "ticketlake-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # ship the library to the Python workers, whatever folder the tests run from
    archive = shutil.make_archive(f"{scratch}/lib/ticketlake", "zip", root_dir=str(ROOT), base_dir="ticketlake")
    session.sparkContext.addPyFile(archive)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root()}/odd"
