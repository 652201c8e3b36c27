import os
import tempfile

import pytest

from reshare.session import build_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reshare-tests-")
    session = build_session(
        app_name="reshare-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session", params=["odd", "sf0.001", "sf0.01"])
def any_dir(request):
    return os.path.join(data_dir(), request.param)
