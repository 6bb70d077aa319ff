import os

import pytest

from shoplens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_root(), "odd")
