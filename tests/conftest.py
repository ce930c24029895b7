"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from specworth.session import session_builder
from specworth.sources.tables import read_sales
from tests import samples
from tests.settings import LARGE_DATA_CONF, changed_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("specworth-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def as_if_large(configure) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


def get_shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the shared data directory at the smallest scale factor."""
    return get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the shared data directory at a scale factor where sketches are no longer exact."""
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and messy text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the shared and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def any_sales(spark, any_dir) -> DataFrame:
    return read_sales(spark, any_dir)


@pytest.fixture(scope="session")
def shop(spark) -> DataFrame:
    """Return eight sample sales rows whose expected results can be calculated by hand."""
    return samples.make_sales_df(spark, samples.SAMPLE_SALES_ROWS)
