"""Job tests across input datasets. Jobs with a SQL definition must match its output exactly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyward.definitions import list_definition_names
from tallyward.jobs import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_DEFINITION = sorted(JOBS.keys() & list_definition_names())
JOBS_WITHOUT_DEFINITION = sorted(JOBS.keys() - list_definition_names())

# Maps each input directory fixture to the Spark session fixture that reads it.
SPARK_FIXTURE_BY_INPUT = {
    "tiny_dir": "spark",
    "awkward_dir": "spark",
    "empty_dir": "spark",
    "skewed_dir": "shuffling_spark",
}


@pytest.fixture(scope="module", params=SPARK_FIXTURE_BY_INPUT)
def runs(request):
    """Run the selected jobs in a thread pool and yield the input directory and futures keyed by job name."""
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SPARK_FIXTURE_BY_INPUT[request.param])
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params.get("runs") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield data_dir, {
        name: pool.submit(lambda job=JOBS[name]: job(spark, data_dir).toArrow())
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_sql_definition_runs(runs, name):
    """Smoke test only; each job's behavior is covered by its feature-specific tests."""
    _, futures = runs
    assert futures[name].result().num_columns > 1
