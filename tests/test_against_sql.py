"""Check that every job with a reference SQL query returns exactly the same result as that query."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest

from tablewarden.cli import Job, discover_jobs
from tests.support.compare import assert_matches_sql, run_sql


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job on tiny tables leaves most cores idle."""
    selected_cases = [
        itemgetter("name", "data", "joins")(item.callspec.params)
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    sessions = {"broadcast": spark, "salted": spark.newSession()}
    sessions["salted"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(name: str, data_dir: str, join_strategy: str):
        return JOBS[name](sessions[join_strategy], data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_fixture, join_strategy): pool.submit(
            run_job, name, request.getfixturevalue(data_fixture), join_strategy
        )
        for name, data_fixture, join_strategy in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize(
    ("data", "joins"),
    [
        ("sample_dir", "broadcast"),
        ("awkward_dir", "broadcast"),
        ("awkward_dir", "salted"),
        ("empty_dir", "broadcast"),
    ],
)
def test_job_matches_its_sql(request, results, name, data, joins):
    actual = results[name, data, joins].result()
    assert_matches_sql(
        actual, get_reference_sql(JOBS[name]), request.getfixturevalue(data)
    )


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    jobs_without_rows = [
        name
        for name, job in JOBS.items()
        if not len(run_sql(get_reference_sql(job), awkward_dir))
    ]
    assert len(JOBS) > 80
    assert jobs_without_rows == []
