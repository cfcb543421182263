import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from asterion.session import build_session
    session = build_session("local[4]", app="asterion-tests", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="asterion-tests-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="asterion-test-")
