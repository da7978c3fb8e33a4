import os
import tempfile

import pytest

from shelfwise.session import OUTPUT_DIR_CONF, build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = build_session(
        master="local[*]", app_name="shelfwise-tests", shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "8g"})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        # No shared folder configured: a fresh local one stands in on this machine.
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    # Job outputs and stream checkpoints of this test run stay in its own folder.
    session.conf.set(OUTPUT_DIR_CONF, os.path.join(scratch, "out"))
    yield session
    session.stop()
