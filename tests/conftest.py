import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_site
from tests.builders import SiteBuilder
from tests.compare import create_large_table_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


def _get_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        # The tests create many sessions, so share the codegen cache and Python workers.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # A DST transition within the data's time range exposes implicit time zone conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["whole", "split"])
def any_spark(request, spark):
    """Provide the default session and one that forces the code paths for large, skewed tables."""
    return spark if request.param == "whole" else create_large_table_session(spark)


@pytest.fixture(scope="session")
def sample_tables(request):
    return os.path.join(_get_data_dir(), request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(_get_data_dir(), "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return build_edge_case_site().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    site = SiteBuilder()
    site.rows["url_templates"].clear()
    return site.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def site():
    return SiteBuilder()
