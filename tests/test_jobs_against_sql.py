"""Test that each job with a reference SQL file matches that query's result in DuckDB."""

import tomllib
from pathlib import Path

import pytest

from tallyhouse.catalog import JOBS
from tests.support import (
    assert_matches_sql,
    parse_schema_columns,
    run_sql,
    get_sample_warehouse_path,
    get_sql_path,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text(encoding="utf-8")
)


@pytest.fixture
def sample() -> str:
    return get_sample_warehouse_path("sf0.01")


@pytest.mark.parametrize("warehouse", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, warehouse):
    job = JOBS[name]
    source = request.getfixturevalue(warehouse)
    result = job(spark, source)
    assert_matches_sql(result, source, get_sql_path(job).read_text(encoding="utf-8"))
    assert name not in EXPECTED_COLUMNS or result.dtypes == parse_schema_columns(
        EXPECTED_COLUMNS[name]
    )


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_COLUMNS if name not in JOBS_WITH_SQL]
)
def test_job_without_reference_sql_has_expected_schema(spark, empty, name):
    assert JOBS[name](spark, empty).dtypes == parse_schema_columns(
        EXPECTED_COLUMNS[name]
    )


def test_reference_queries_return_rows_on_edge_case_warehouse(awkward):
    queries = {
        name: get_sql_path(JOBS[name]).read_text(encoding="utf-8")
        for name in JOBS_WITH_SQL
    }
    jobs_without_rows = [
        name for name, sql in queries.items() if not run_sql(awkward, sql)[1]
    ]
    # This job needs more than 100 repeat buyers, so it is covered separately in test_reports.py.
    assert jobs_without_rows == ["barcode_repurchase_gap"]
