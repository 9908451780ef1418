import os
import tempfile

import pytest

from marketframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-")
    spark = build_session(conf={"spark.checkpoint.dir": f"{folder}/checkpoints", "spark.driver.memory": "8g"})
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
