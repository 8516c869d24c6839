import os

import pytest

from chandlery.runtime import build_session, unique_name
from chandlery.store import Store
from tests.rows import DataFrameFactory

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def foreign_time_zone(spark):
    """Run every test in a time zone with daylight saving, since results must not depend on the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def frames(spark):
    return DataFrameFactory(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, tmp_path / "store", unique_name("test"))


@pytest.fixture
def setting(spark):
    """Override Spark session config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
