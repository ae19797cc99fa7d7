import os
from contextlib import ExitStack

import pytest

from tests.datasets import write_empty_dataset, write_messy_dataset
from tests.support import PlantedFailure
from waybill.session import build_session, sql_defaults


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a time zone far from UTC to expose any dependence on the session time zone.

    Spark's more expensive diagnostics are disabled because they add significant overhead to small jobs.
    """
    settings = {
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("waybill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to the path of its sample dataset."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def datasets(sample_data, tmp_path_factory):
    """Return the paths of three datasets: realistic, messy (key collisions and edge cases), and empty."""
    return {
        "sample": sample_data("sf0.001"),
        "tangled": write_messy_dataset(tmp_path_factory.mktemp("tangled")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def fail_once(monkeypatch):
    """Patch a function or method to raise ``PlantedFailure`` on its next call, before or after it executes."""

    def inject_failure(target, name, after=False):
        original = getattr(target, name)

        def failing_wrapper(*args, **kwargs):
            monkeypatch.setattr(target, name, original)
            if after:
                original(*args, **kwargs)
            raise PlantedFailure

        monkeypatch.setattr(target, name, failing_wrapper)

    return inject_failure


@pytest.fixture
def sql_settings(spark):
    """Apply SQL settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(sql_defaults(spark, settings))
