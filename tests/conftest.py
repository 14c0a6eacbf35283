import os
import tempfile

import pytest

from fareflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fareflow-tests-")
    session = build_session(
        app_name="fareflow-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fareflow-case-")
