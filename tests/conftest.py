import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from landtally import limits
from landtally.session import get_or_create_session
from tests.support.awkward import generate_edge_case_rows
from tests.support.tables import Tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_or_create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Lower the thresholds so small inputs take the large-table and skew code paths, and use a time zone with DST."""
    configure(
        {
            limits.BROADCAST_BYTES.key: "0",
            limits.HOT_KEY_ROWS.key: "3",
            limits.DENSE_CELL_ROWS.key: "6",
            limits.EDGES_PER_TASK.key: "30",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Vancouver",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample warehouse, which contains a few thousand features."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    """Build a small warehouse of edge-case rows."""
    return Tables(
        write_warehouse(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())
    )
