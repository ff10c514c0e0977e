"""Tests for the command-line interface."""

import uuid
from pathlib import Path

import pytest

from tallyhouse import catalog, cli
from tallyhouse.plans.sql_folder import HEADER_END, HEADER_START
from tallyhouse.sources.jdbc import Database
from tests.support import assert_rows, list_data_files


@pytest.fixture
def command(run, monkeypatch):
    """Provide a helper that runs a CLI command in the test session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: run.spark)

    def invoke(
        *args: object, source: object = run.source, day: object = run.run_day
    ) -> int:
        common_args = ["--source", source, "--output", run.output, "--run-day", day]
        return cli.main([str(arg) for arg in (*args, *common_args)])

    return invoke


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.JOBS if f"`{name}`" not in readme] == []


def test_run_publishes_reports_and_saves_analyses(run, command):
    assert command("run", "platform_recruit", "recruit_attainment") == 0
    assert not run.target("platform_recruit").read().isEmpty()
    assert not run.target("recruit_attainment").read().isEmpty()


def test_run_can_publish_to_the_catalog(spark, command):
    spark.sql("CREATE DATABASE dashboards")
    assert (
        command("run", "platform_recruit_target", "--database", "catalog:dashboards")
        == 0
    )
    assert not spark.table("dashboards.platform_recruit_target").isEmpty()


def test_daily_continues_after_failure_and_skips_completed_jobs(
    run, command, monkeypatch
):
    def failing_job(spark, source, **options):
        raise ConnectionError

    monkeypatch.setattr(
        catalog, "DAILY", (failing_job, catalog.JOBS["platform_activity_load"])
    )
    assert command("daily") == 1
    files_before = list_data_files(run.output)
    assert command("daily", "--refresh") == 1
    assert files_before and list_data_files(run.output) == files_before


def test_sql_folder_fails_if_any_file_fails(run, command, tmp_path):
    (tmp_path / "good.sql").write_text(
        f"{HEADER_START}\ntable_name: t\n{HEADER_END} SELECT 1 AS n"
    )
    assert command("sql-folder", tmp_path) == 0
    assert_rows(run.target("bi.t").read(), [(1,)])
    (tmp_path / "bad.sql").write_text("SELECT 1")
    assert command("sql-folder", tmp_path) == 1


def test_import_csv(run, command, tmp_path):
    csv_path = tmp_path / "stock.csv"
    csv_path.write_text("code,units\n007,3\n008,many\n")
    assert (
        command(
            "import-csv", "stock", "--schema", "code string, units int", source=csv_path
        )
        == 0
    )
    assert_rows(run.target("stock").read(), [("007", 3)])
    assert run.target("stock_quarantine").read().count() == 1


def test_transfer(spark, command, setting):
    setting(
        "spark.tallyhouse.jdbc.db.url",
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    )
    database = Database.from_settings(spark, "db")
    database.write_table("numbers", spark.range(20))
    query_args = ["--query", 'SELECT * FROM numbers WHERE "id" > 4', "--split-by", "id"]
    assert (
        command("transfer", "copied", *query_args, "--database", "db", source="db") == 0
    )
    assert database.count("copied") == 15


def test_rerun_preserves_change_log(run, command):
    assert command("run", "report_restatement") == 0
    change_log = run.target("report_restatement").read().collect()
    assert command("run", "report_restatement") == 0
    assert {change.run_day for change in change_log} == {run.run_day}
    assert_rows(run.target("report_restatement").read(), change_log)


@pytest.mark.usefixtures("command")
def test_daily_advances_run_day_in_business_time_zone(run, monkeypatch):
    monkeypatch.setattr(catalog, "DAILY", (catalog.JOBS["barcode_quality_complaint"],))
    args = [
        "--source",
        run.source,
        "--output",
        run.output,
        "--time-zone",
        "Australia/Sydney",
    ]
    for day in (13, 14, 15):
        assert cli.main(["daily", "--fired-at", f"2021-04-{day}T22:00Z", *args]) == 0
    assert (run.folder / "exports").names() == ["2021-04-13", "2021-04-14"]


def test_loads_business_settings_from_policy_file(run, command, tmp_path):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("brands_outside_cohorts = [1, 2]\nfirst_day = 2021-03-01\n")
    assert command("run", "brand_repurchase_monthly", "--policy", policy_path) == 0
    report = run.target("brand_repurchase_monthly").read().toPandas()
    assert (
        set(report.brand_id) == {0, 4, 7, 130, 9001}
        and min(report.stat_date) == "2021-03"
    )


def test_job_receives_only_supported_options(command, monkeypatch):
    def stream(spark, source, files_per_batch=None, **options):
        received.append(files_per_batch)

    received = []
    monkeypatch.setitem(catalog.JOBS, "stream", stream)
    assert (
        command("run", "stream", "platform_recruit_target", "--files-per-batch", 2) == 0
    )
    assert received == [2]


@pytest.mark.parametrize(
    ("job", "code"),
    [("recruit_attainment", 0), ("overlong_value_quarantine", 1), ("sales_cube", 1)],
)
def test_missing_snapshot_preserves_existing_output(run, command, job, code):
    assert command("run", job) == 0
    files_before = list_data_files(run.output)
    assert command("run", job, day="2021-04-25") == code
    assert list_data_files(run.output) == files_before
