"""Shared fixtures: one local Spark session and the folder of the test tables."""

import os
import tempfile

import pytest

from seqfunnel.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Spark's Python workers import the package from the same checkout as the tests.
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
    ckpt = tempfile.mkdtemp(prefix="seqfunnel-tests-")
    session = build_session("local[4]", "seqfunnel-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
