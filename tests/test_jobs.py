"""Tests comparing jobs with their reference SQL on sample data, edge cases under stress settings, and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from geotopics.jobs.catalog import get_all_jobs
from tests.support import assert_same_rows, connect_duckdb, arrow_table_to_rows

JOBS = get_all_jobs()
# Small jobs are dominated by single-threaded query planning, so run several concurrently.
MAX_CONCURRENT_JOBS = 4


def get_job_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def settings(spark, strained_spark, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (strained_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Submit the job for each selected test case and yield the futures, keyed by (name, tables)."""

    def run_job(name, tables):
        return JOBS[name](*settings[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(name, tables, results, settings):
    expected = connect_duckdb(settings[tables][1]).execute(get_job_sql(name))
    actual = results[name, tables].result()
    assert actual.column_names == [column[0] for column in expected.description]
    assert_same_rows(arrow_table_to_rows(actual), expected.fetchall())
    assert actual.num_rows or tables == "empty"


@pytest.mark.parametrize("name", [name for name in JOBS if not get_job_sql(name)])
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_job_without_reference_sql_returns_rows_iff_input_is_non_empty(
    name, tables, results
):
    assert bool(results[name, tables].result().num_rows) == (tables == "odd")
