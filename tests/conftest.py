import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tooltally.session import JOB_CONF


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``TEST_DATA_DIR`` is required)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("tooltally-tests") \
        .config("spark.sql.shuffle.partitions", "8")
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tooltally-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
