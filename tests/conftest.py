import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from keelson.plans.chat_sql import CAPTURED_SIGNING_SECRET
    from keelson.session import build_session
    session = build_session("local[*]", app_name="keelson-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("keelson.chat.signingSecret", CAPTURED_SIGNING_SECRET)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-tests-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
