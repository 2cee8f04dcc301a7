import os
import tempfile

import pytest

from geoslice.session import build_session, checkpoint_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="geoslice-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="geoslice-ckpt-"))
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="geoslice-out-")
