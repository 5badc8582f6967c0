"""Tests that every job with a reference SQL query matches it on typical, edge-case and empty data."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from firmatlas.jobs import JOBS
from tests.support import assert_matches_sql, treated_as_large


def sql_for(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if sql_for(name)]


def compare_all(spark, folder: str) -> dict[str, Future]:
    """Compare jobs with their SQL concurrently, since each uses only one core on small tables."""

    def compare_job(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, folder), sql_for(name), folder)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare_job, name) for name in JOBS_WITH_SQL}


@pytest.fixture(scope="module")
def on_usual(spark, small_dir):
    return compare_all(spark, small_dir)


@pytest.fixture(scope="module")
def on_odd(spark, odd_dir):
    with treated_as_large(spark):
        return compare_all(spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return compare_all(spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_tables(on_usual, name):
    on_usual[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(on_odd, name):
    on_odd[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
