import os
import tempfile

import pytest

from civicstar.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("civicstar-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicstar-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="civicstar-test-")
