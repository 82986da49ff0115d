import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    extra = {"spark.driver.memory": "4g"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="rivulet-test-")
    session = build_session("local[4]", "rivulet-tests", shuffle_partitions=4, extra=extra)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rivulet-case-")


@pytest.fixture(scope="session")
def data_root():
    from compare import data_root as root

    return root()
