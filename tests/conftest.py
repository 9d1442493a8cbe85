import os

import pytest

from ringledger.operators import joins, skew
from ringledger.session import build_session
from ringledger.sources.store import Store
from tests.samples import write_edge_case_dataset

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with task retries, in a daylight saving time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample dataset {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dataset():
    return _sample_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset():
    return _sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def large_dataset():
    return _sample_dataset("sf0.1")


@pytest.fixture(scope="session")
def messy_dataset(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(params=["medium_dataset", "messy_dataset"])
def dataset(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def large_data_plans(spark):
    """Force large-table query plans by lowering the hot key threshold and disabling broadcast joins."""
    spark_conf = {
        skew.HOT_KEY_ROWS_SETTING: "25",
        joins.BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
