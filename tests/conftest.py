"""Shared Spark session for the test suite (local mode, UTC, small shuffles)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from reportkit.session import build_session

    session = build_session("local[4]", app_name="reportkit-tests", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reportkit-ckpt-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)
