import os
import tempfile

import pytest

from deskhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="deskhouse-tests-")
    session = build_session("local[4]", app_name="deskhouse-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")
