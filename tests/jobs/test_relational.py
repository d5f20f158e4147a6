"""Check that every job with reference SQL returns the same rows as running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from anaquel.cli import JOBS
from anaquel.plans import sql
from tests.support.datasets import assert_same_rows

SQL_JOB_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in files(sql).iterdir()
    if file.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(run_everywhere, name):
    for dataset, rows in run_everywhere(JOBS[name]):
        columns, expected = dataset.query(sql.read_reference_sql(JOBS[name]))
        assert_same_rows(rows, expected, dataset.name)
        assert all(list(row.asDict()) == columns for row in rows[:1])
