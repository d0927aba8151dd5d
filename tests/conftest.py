"""Shared fixtures: a local Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from clinirank.session import local_session
from folders import data_root


@pytest.fixture(scope="session")
def spark():
    session = local_session("clinirank-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Each test session writes under a fresh folder inside the configured shared folder.
        session.conf.set("clinirank.shared.dir", os.path.join(configured, f"tests-{uuid.uuid4().hex}"))
    else:
        folder = tempfile.mkdtemp(prefix="clinirank-tests-")
        session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        session.conf.set("clinirank.shared.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
