import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark import the package from this path.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from waypoint.session import local_session

    scratch = tempfile.mkdtemp(prefix="waypoint-test-", dir="/tmp")
    session = local_session(master="local[4]", partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"), app="waypoint-tests")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="waypoint-case-", dir="/tmp")
