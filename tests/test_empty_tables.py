"""Check that every job runs successfully when all input tables are empty."""

import pytest

from feedmill.jobs import JOBS


@pytest.mark.parametrize(("dataset", "job"), [("empty", job) for job in JOBS])
def test_job_returns_no_rows_for_empty_tables(runs, dataset, job):
    result = runs.result(dataset, job)
    assert result.num_rows == 0 and result.num_columns > 0
