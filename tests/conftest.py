import os

import pytest

from shelfline.session import get_session

TABLES = ["daily_ops", "sheet_uploads", "model_scores", "questions"]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[*]", shuffle_partitions=8, app_name="shelfline-tests",
                          conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
