import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]").appName("reelframe-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    root = s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()
    if not root:
        # Only here, where the session names no shared folder, the tests pick their own.
        root = tempfile.mkdtemp(prefix="reelframe-ckpt-")
    s.sparkContext.setCheckpointDir(root)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="reelframe-test-")


def normalize(rows):
    """Rows as sorted tuples with floats rounded and aware timestamps as naive UTC."""
    import datetime as dt

    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
