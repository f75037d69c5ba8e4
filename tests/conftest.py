import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from hushwire.session import build_session

    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    s = build_session("local[*]", "hushwire-tests", conf)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hushwire-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hushwire-case-")


def records(spark, rows):
    """A record table from (seq, key, value) tuples; ts follows seq."""
    import datetime as dt

    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    data = [(s, base + dt.timedelta(seconds=s), k, v) for s, k, v in rows]
    return spark.createDataFrame(data, "seq bigint, ts timestamp, key string, value string")


def empty_records(spark):
    return records(spark, [])
