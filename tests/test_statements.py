"""Check each job's output against its reference SQL."""

from functools import partial
from inspect import signature

import pytest

from quotawatch.cli import get_all_jobs
from quotawatch.session import run_concurrently
from quotawatch.statements import get_job_sql
from tests.support import assert_same_table, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in JOBS_WITH_SQL and "data_dir" in signature(job).parameters
]


@pytest.fixture(scope="module")
def inputs(small_dir, awkward_dir, empty_dir):
    return {"sample": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def job(request):
    return JOBS[request.param]


@pytest.fixture(scope="module")
def results(spark, inputs, job):
    """Return the job's result for each input dataset. The runs are small, so run concurrently."""

    def run_job(data_dir):
        return job(spark, data_dir).toArrow()

    return dict(
        zip(
            inputs,
            run_concurrently(
                spark, *[partial(run_job, path) for path in inputs.values()]
            ),
        )
    )


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(inputs, job, results, kind):
    expected = run_sql(inputs[kind], get_job_sql(job))
    assert expected.num_rows or kind == "empty"
    assert_same_table(results[kind], expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
