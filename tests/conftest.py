import os

import pytest

from fareledger.operators.skew import HOT_KEY_ROWS_SETTING
from fareledger.session import build_session, settings
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST gap within the date range of the edge-case tables.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed lines."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables_dir(request):
    """Parametrize a test over the sample and edge-case directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def split_keys(spark):
    """Simulate a large cluster: keys with over 12 rows are hot, with no coalescing or auto-broadcast."""
    large_cluster_conf = {
        HOT_KEY_ROWS_SETTING: "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, large_cluster_conf):
        yield
