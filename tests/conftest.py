"""Shared fixtures for the Spark session and source datasets."""

import os

import pytest

from tests import tables
from viewrec.session import build_session
from viewrec.sources import Sources


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time to expose any time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Sources:
    return Sources.from_parquet(spark, awkward_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config for one test. The key must not already be set."""
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
