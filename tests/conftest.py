import os
import tempfile

import pytest

from mercator.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "mercator-tests", master="local[*]", conf={"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="mercator-test-")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
