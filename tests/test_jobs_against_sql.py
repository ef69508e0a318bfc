"""Compare every job that has a SQL equivalent with that query's result in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, expected, rows
from tierwatch import catalog

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name in JOBS if catalog.has_sql(name)]

# Spark session and data directory fixture names for each kind of input.
INPUTS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark_at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def _run_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    return result_df.dtypes, rows(result_df)


@pytest.fixture(scope="module")
def runs(request):
    """Run the selected jobs concurrently, since one job on small inputs leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool, submitted_runs = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        spark, data_dir = map(request.getfixturevalue, INPUTS[case["kind"]])
        future = pool.submit(_run_job, spark, case["name"], data_dir)
        submitted_runs[case["name"], case["kind"]] = data_dir, future
    yield submitted_runs
    pool.shutdown(cancel_futures=True)


def _sort_columns(name):
    """Return the columns in the trailing ORDER BY clause of a job's SQL, if any."""
    clause = re.search(r"ORDER BY ([\w\s,]+)\Z", catalog.render_sql(name))
    return [term.split()[0] for term in clause[1].split(",")] if clause else []


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("kind", INPUTS)
def test_job_matches_sql_schema_rows_and_order(runs, name, kind):
    data_dir, future = runs[name, kind]
    expected_dtypes, expected_rows = expected(name, data_dir)
    actual_dtypes, actual_rows = future.result()

    assert actual_dtypes == expected_dtypes
    assert_same_rows(actual_rows, expected_rows)
    assert expected_rows or kind == "empty"
    for column in _sort_columns(name):
        index = list(dict(actual_dtypes)).index(column)
        assert [row[index] for row in actual_rows] == pytest.approx(
            [row[index] for row in expected_rows]
        )
