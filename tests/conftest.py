"""Shared fixtures for the Spark session and test data folders."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brakesight.session import build_session
from tests.awkward_fleet import awkward_tables
from tests.support import append_table_files, get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "2m",
        # Stop AQE from coalescing tiny shuffles into one partition, which would leave multi-task execution untested.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write the edge-case fleet dataset, with three files per table, and return its folder."""
    folder = tmp_path_factory.mktemp("awkward")
    for part in range(3):
        append_table_files(
            folder, **{name: table[part::3] for name, table in awkward_tables().items()}
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return append_table_files(
        tmp_path_factory.mktemp("empty"),
        **{name: table[:0] for name, table in awkward_tables().items()},
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Run the jobs in the module's ``runs`` markers concurrently, since one small job leaves most cores idle."""

    def run_job(job, folder):
        return job(spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            run_job,
            marker.kwargs["job"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if item.module is request.module and (marker := item.get_closest_marker("runs"))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, data_dir, request):
    """Return the output of the job in the test's ``runs`` marker for its data folder, as an Arrow table."""
    return started_jobs[request.node].result()
