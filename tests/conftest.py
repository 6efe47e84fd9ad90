import os
from pathlib import Path

import pytest

from carespine.plans.jobs import build_master
from carespine.runtime.session import start_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.folders import write_data_folder
from tests.support.sessions import FORCE_SPLIT_CONF, configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        # Results must not depend on the session time zone, so tests run in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole", "split"])
def any_scale(request, spark):
    """Run a test twice: with default settings, then forcing the paths for large, skewed data."""
    with configured(spark, FORCE_SPLIT_CONF if request.param == "split" else {}):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_build(spark, awkward_dir, tmp_path_factory):
    """Return the build output directory for the edge-case data. Copy it before writing to it."""
    out_dir = str(tmp_path_factory.mktemp("build"))
    build_master(spark, awkward_dir, out_dir)
    return out_dir
