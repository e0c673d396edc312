import os
import tempfile

import pytest

from parcelflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        path = tempfile.mkdtemp(prefix="parcelflow-tests-", dir="/tmp")
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def workdir(spark):
    root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(dir="/tmp")
    return tempfile.mkdtemp(prefix="case-", dir=root.replace("file:", ""))
