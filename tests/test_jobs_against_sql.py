"""Compare each job that has an exact expected result against its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, run_sql
from tests.support.jobs import SQL_STATEMENT_BY_JOB
from tests.support.sessions import FORCE_SPLIT_CONF, configured

SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_and_split": ("awkward_dir", FORCE_SPLIT_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Run the selected jobs concurrently and yield the data directory and a future per job."""
    data_dir_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["scenario"] == request.param
    ]

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with configured(spark, settings), ThreadPoolExecutor(4) as pool:
        yield data_dir, {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_STATEMENT_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(scenario, job):
    data_dir, futures = scenario
    assert_same_table(
        futures[job].result(),
        run_sql(data_dir, f"FROM {{{SQL_STATEMENT_BY_JOB[job]}}}"),
    )
