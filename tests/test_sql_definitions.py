"""Test that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from studyhall.cli import JOBS
from studyhall.definitions import load_reference_sql
from tests.helpers import assert_same_rows, query_duckdb, collect_rows

PACKAGE_BY_JOB = {name: job.__module__.split(".")[1] for name, job in JOBS.items()}
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if (files("studyhall") / PACKAGE_BY_JOB[name] / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Return a (columns, rows) future per selected job. Jobs run concurrently as they are mostly idle on small inputs."""

    def run_job(name: str):
        result_df = JOBS[name](spark, folder)
        return result_df.columns, collect_rows(result_df)

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(folder, results, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = query_duckdb(
        folder, load_reference_sql(PACKAGE_BY_JOB[name], name)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
