"""Shared fixtures: one local Spark session and the input folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardsentry.session import build_session


def data_dir(scale: str) -> str:
    """An input folder under ``$TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``odd``...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cardsentry-test-"),
    })
    yield session
    session.stop()
