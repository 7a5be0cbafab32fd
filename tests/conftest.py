import os
from pathlib import Path

import pytest

from feedmill.session import build_session
from feedmill.sinks.folders import StagingArea
from tests import made_up
from tests.awkward import generate_edge_case_tables
from tests.runs import Dataset, JobRunner


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny queries, for which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session with auto-broadcast joins disabled and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def stage(tmp_path):
    return StagingArea(str(tmp_path / "staged"))


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def runs(request, spark, harsh_spark, test_data, tmp_path_factory):
    tables = generate_edge_case_tables(request.config.getoption("seed", 7))
    edge_case_dir = made_up.write_tables(tmp_path_factory.mktemp("awkward"), **tables)
    sample_dir = test_data / request.config.getoption("sample", "sf0.01")
    datasets = {
        "sample": Dataset(spark, str(sample_dir)),
        "awkward": Dataset(harsh_spark, edge_case_dir, is_watched=True),
        "empty": Dataset(spark, made_up.write_tables(tmp_path_factory.mktemp("empty"))),
    }
    with JobRunner(datasets, tmp_path_factory.mktemp("out")) as runner:
        for item in request.session.items:
            parameters = getattr(item, "callspec", None) and item.callspec.params
            if parameters and {"dataset", "job"} <= parameters.keys():
                runner.start(parameters["dataset"], parameters["job"])
        yield runner


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="which folder of TEST_DATA_DIR to use"
    )
    parser.addoption(
        "--seed", default=7, type=int, help="which awkward tables to make up"
    )
