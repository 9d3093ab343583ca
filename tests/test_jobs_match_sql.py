"""Tests that every job with a reference SQL query returns the same rows as that query does in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewright.cli import find_jobs
from tests.comparing import assert_same_rows, query_column_names, query_rows

JOBS = find_jobs()


def find_reference_sql(job_name: str) -> str | None:
    """Return the ``<NAME>_SQL`` constant from the job's sibling ``_sql`` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job_name.upper()}_SQL", None
    )


@pytest.fixture(
    scope="module",
    params=[("small_dir", "10MB"), ("odd_dir", "-1"), ("empty_dir", "10MB")],
    ids=["generated_tables", "odd_tables_without_broadcasts", "empty_tables"],
)
def runs(request, spark):
    """Yield a data directory and a future per selected job. Jobs run concurrently to keep the cores busy."""
    fixture_name, broadcast_threshold = request.param
    data_dir = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)

    def run_job(name: str):
        result_df = JOBS[name](session, data_dir)
        return result_df.columns, result_df.collect()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [case["name"] for case in cases if case["runs"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", [name for name in JOBS if find_reference_sql(name)])
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    columns, rows = futures[name].result()
    assert columns == query_column_names(data_dir, find_reference_sql(name))
    assert_same_rows(rows, query_rows(data_dir, find_reference_sql(name)))
