import os

import pytest

from arrears.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="arrears-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 feed folders (and odd/)."""
    return os.environ["TEST_DATA_DIR"]
