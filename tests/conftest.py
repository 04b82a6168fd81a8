import os
import tempfile

import pytest

from arrecada.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra_conf={
        "spark.sql.shuffle.partitions": "4", "spark.log.level": "ERROR",
        "spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arrecada-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the test data")
    return path
