"""Shared Spark session and sample warehouse fixtures."""

from contextlib import ExitStack

import pytest

from lodgemart.session import get_session
from tests.odd_market import make_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    changed_settings,
    get_data_folder,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    """A session that retries failed tasks once, with a large UTC offset to expose time zone bugs."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, so planning and compilation dominate runtime.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("local[*,2]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """A function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def large_data(configure):
    """Force the large-data strategies: salting, slicing and shuffling instead of broadcasting."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small-data", "large-data"])
def each_strategy(request, configure):
    """Run a test once with the default strategies and once with the large-data strategies."""
    if request.param == "large-data":
        configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample():
    """Path to a dataset with a few hundred listings."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    """Path to a dataset with a few dozen listings."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Path to a small edge-case dataset with missing values, duplicates and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
