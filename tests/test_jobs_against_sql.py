"""Check each deterministic job against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_job_sql
from textmood.cli import discover_jobs
from textmood.sources.scratch import scratch_scope
from textmood.statements import has_statement

SQL_JOBS = [name for name in discover_jobs() if has_statement(name)]
DATA_DIR_FIXTURES = ["odd_dir", "empty_dir", "sample_dir"]


@pytest.fixture(scope="module")
def results(request, shared_spark):
    """Yield a future per selected test case. Jobs run concurrently because query planning dominates on small tables."""

    def run_job(name, data_dir):
        session = shared_spark.newSession()
        with scratch_scope(session):
            return discover_jobs()[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def columns(table):
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(request, results, folder, name):
    expected = run_job_sql(name, request.getfixturevalue(folder))
    actual = results[name, folder].result()
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
    assert len(expected) > 0 or folder == "empty_dir"
