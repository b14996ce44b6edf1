import os

import pytest

from driftnet.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="driftnet-tests", partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{os.environ['TEST_DATA_DIR']}/odd"
