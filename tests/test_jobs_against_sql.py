"""Compare each job that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from civiscope.catalog import JOBS
from civiscope.plain_sql import load_statements
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("job", sorted(load_statements()))
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(JOBS[job](spark, data_dir), run_reference_sql(job, data_dir))


@pytest.mark.parametrize("job", sorted(load_statements()))
def test_reference_sql_returns_rows_for_edge_case_data(odd_dir, job):
    assert run_reference_sql(job, odd_dir)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
