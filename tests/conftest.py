import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from spendtrail.session import build_session
from tests.compare import changed_settings
from tests.feeds import write_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_feeds():
    """Path to feeds with about 100,000 impressions."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_feeds():
    """Path to feeds with about a million impressions, enough to evaluate a model or an estimate."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))
