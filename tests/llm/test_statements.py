"""Test that text jobs with a SQL equivalent match the result of their reference query."""

from pathlib import Path

import duckdb
import pytest

from quotawatch.llm import jobs
from quotawatch.llm.inputs import SCHEMAS
from quotawatch.statements import get_job_sql
from tests.support import assert_same_table

JOBS_WITH_SQL = [
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_words,
    jobs.nearest_vectors,
    jobs.chat_digests,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(sample_dir) / f"{name}.parquet")).to_view(name)
    expected = connection.sql(get_job_sql(job)).to_arrow_table()
    assert expected.num_rows
    assert_same_table(job(spark, sample_dir).toArrow(), expected)
