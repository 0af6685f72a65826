import os

import pytest

from tests.ahead import prefetch_results
from tests.builders import write_tables
from tests.odd_market import EdgeCaseMarket
from tollbook.jobs import get_all_jobs
from tollbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tollbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": (
                f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseMarket(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, data: str) -> str:
    """Return the directory of the fixture named by the test's `data` parameter."""
    return request.getfixturevalue(data)


@pytest.fixture(scope="module")
def running_jobs(request, spark):
    def make_task(item: pytest.Item):
        job = get_all_jobs()[item.callspec.params["job"]]
        input_dir = request.getfixturevalue(item.callspec.params["data"])
        return lambda: job(spark, input_dir).collect()

    yield from prefetch_results(request, make_task)


@pytest.fixture
def result(request, running_jobs, job: str, data: str) -> list:
    """Return the collected rows for the test's `job` and `data` parameters."""
    return running_jobs[request.node].result()
