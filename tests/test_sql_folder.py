"""Tests for SQL file jobs. The invalid files used here are synthetic test data."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.plans import sql_folder
from tallyhouse.plans.sql_folder import (
    HEADER_END,
    HEADER_START,
    JobFile,
    run_sql_folder,
)
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.tables import WriteMode
from tests.support import assert_rows


def make_job_sql(header: str, query: str = "SELECT 1 AS one") -> str:
    return f"{HEADER_START}\n{header}\n   {HEADER_END}\n{query}\n"


@pytest.fixture(params=["with PyYAML", "without PyYAML"])
def either_parser(request, monkeypatch):
    if request.param == "without PyYAML":
        monkeypatch.setattr(sql_folder, "yaml", None)


@pytest.fixture
def run_files(run, tmp_path):
    """Provide a helper that writes SQL files, runs their folder and returns outcomes by file name."""

    def write_and_run(**files: str):
        folder = tmp_path / "jobs"
        folder.mkdir(exist_ok=True)
        (folder / "notes.txt").write_text("not a job")
        for name, text in files.items():
            (folder / f"{name}.sql").write_text(text, encoding="utf-8")
        return {
            result.file_name: result.outcome
            for result in run_sql_folder(run, str(folder))
        }

    return write_and_run


def test_header_requires_only_table_name(either_parser):
    job = JobFile.parse(make_job_sql("table_name: daily", "SELECT 1; -- the end"))
    assert job == JobFile("bi.daily", WriteMode.REPLACE, "SELECT 1")


def test_header_comments_and_unknown_keys_are_ignored(either_parser):
    header = "# table_name : old\ndatabase : audit\ntable_name : 'new' # why\nif_exist : append \n"
    job = JobFile.parse(make_job_sql(header + "schedule_interval : 5 7 * * *"))
    assert (job.target, job.mode) == ("audit.new", WriteMode.APPEND)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("SELECT 1", "no header"),
        (f"{HEADER_START}\ntable_name: t\nSELECT 1", "no header"),
        (make_job_sql(""), "lacks table_name"),
        (make_job_sql("database: bi"), "lacks table_name"),
        (make_job_sql("just words"), "cannot be read"),
        (make_job_sql("table_name: t\nif_exist: merge"), "merge"),
        (make_job_sql("table_name: ../../t"), "not a table name"),
    ],
)
def test_invalid_header_raises_descriptive_error(either_parser, text, reason):
    with pytest.raises(ValueError, match=reason):
        JobFile.parse(text)


def test_file_failures_are_isolated_and_rerun_skips_loaded_files(run, run_files):
    files = {
        "a": "SELECT 1",
        "b": make_job_sql("table_name: broken", "SELECT * FROM nowhere"),
        "c": make_job_sql(
            "table_name: brands", "SELECT * FROM brand_dim WHERE dt = :yesterday -- all"
        ),
    }
    first_run = run_files(**files)
    second_run = run_files()
    assert [outcome.status for outcome in first_run.values()] == [
        "rejected",
        "failed",
        "loaded",
    ]
    assert [outcome.status for outcome in second_run.values()] == [
        "rejected",
        "failed",
        "skipped",
    ]
    assert (
        "no header" in first_run["a.sql"].reason
        and "nowhere" in first_run["b.sql"].reason
    )
    assert_rows(run.target("bi.brands").read(), run.snapshot("brand_dim").collect())
    assert not run.spark.catalog.tableExists("brand_dim")


def test_job_file_cannot_execute_ddl(run, run_files):
    command = "CREATE TABLE smuggled USING parquet AS SELECT 1"
    outcomes = run_files(a=make_job_sql("table_name: t", command))
    assert outcomes["a.sql"].status == "failed"
    assert not run.spark.catalog.tableExists("smuggled")


def test_query_supports_run_day_parameter_and_custom_date_functions(run, run_files):
    query = """
        WITH next AS (SELECT months_add(:run_day, 1) AS day)
        SELECT from_timestamp(day, 'yyyy-MM') AS month FROM next;
    """
    run_files(a=make_job_sql("table_name: t", query))
    assert_rows(run.target("bi.t").read(), [("2021-05",)])


def test_unknown_date_unit_fails_job(run_files):
    (outcome,) = run_files(
        a=make_job_sql("table_name: t", "SELECT trunc(now(), 'WW') AS d")
    ).values()
    assert outcome.status == "failed" and "no unit WW" in outcome.reason


def test_job_file_waits_for_upstream_snapshots(run, tmp_path):
    file = tmp_path / "job.sql"
    file.write_text(make_job_sql("table_name: t\nwait_for: brand_dim, goods_sku"))
    daily_runs = (replace(run, run_day=date(2021, 4, day)) for day in (20, 15))
    assert [
        run_sql_folder(daily_run, file)[0].outcome.status for daily_run in daily_runs
    ] == ["waiting", "loaded"]


def test_query_runs_on_remote_database_and_failed_file_is_retried(run, tmp_path):
    remote_db = Database(
        run.spark, {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}
    )
    query = 'SELECT "id", :run_day AS "day" FROM numbers WHERE "id" > 0 -- all but the first'
    (tmp_path / "job.sql").write_text(make_job_sql("table_name: t", query))
    (first_attempt,) = run_sql_folder(run, tmp_path, remote_db)
    assert (
        first_attempt.outcome.status == "failed"
        and "NUMBERS" in first_attempt.outcome.reason.upper()
    )
    remote_db.write_table("numbers", run.spark.range(2))
    run_sql_folder(run, tmp_path, remote_db)
    assert_rows(run.target("bi.t").read(), [(1, run.run_day)])
