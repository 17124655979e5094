import os
from pathlib import Path

import pytest

from rowtide import Lake
from rowtide.operators.skew import ROWS_PER_SALT_CONF
from rowtide.session import create_session, clone_session
from tests import made_up

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    ROWS_PER_SALT_CONF: "8",
}


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight saving time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    session = create_session("rowtide tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that forces large-data code paths: no auto-broadcast, salted hot keys."""
    return clone_session(spark, LARGE_DATA_CONF)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map dataset names to directories for the provided, edge-case and empty datasets."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated = {"awkward": made_up.generate_edge_case_tables(), "empty": {}}
    return {name: str(data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")} | {
        name: made_up.write_dataset(tmp_path_factory.mktemp(name), tables)
        for name, tables in generated.items()
    }
