"""Tests for load job skip conditions, retries and restarts."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.plans import dimensions
from tallyhouse.plans.daily import (
    ARCHIVED_TABLES,
    build_archive_job,
    resume_daily_jobs,
    snapshot_archive,
)
from tallyhouse.plans.gates import check_freshness
from tallyhouse.plans.jobs import LoadJob, Status, publish, run_job, run_jobs
from tallyhouse.plans.monitoring import warehouse_freshness
from tallyhouse.plans.refresh import refresh_report
from tallyhouse.plans.run import Run
from tallyhouse.reports.aftersales.complaints import brand_complaint_monthly
from tallyhouse.reports.sales.to_date import platform_mtd_ytd
from tallyhouse.sources.csv_files import CsvExport
from tallyhouse.sources.tables import Table
from tests.support import assert_rows, list_data_files, fail_once, write_warehouse


def run_job_on_day(job, run, day: int):
    return job(run.spark, run.source, run_day=date(2021, 4, day), output=run.output)


def test_publish_exports_csv_with_header_to_dated_directory(run):
    publish(run, "numbers", lambda: run.spark.sql("SELECT '007' AS code, '茶' AS name"))
    (file,) = list_data_files(Path(run.output, "exports/2021-04-14/numbers"))
    assert file.read_text(encoding="utf-8") == "code,name\n007,茶\n"


def test_publish_skips_building_query_when_target_exists(run):
    publish(run, "numbers", lambda: run.spark.range(2))
    assert (
        publish(run, "numbers", lambda: pytest.fail("the query was built")).count() == 2
    )


def test_refresh_overwrites_existing_target(run):
    publish(run, "numbers", lambda: run.spark.range(2))
    assert (
        publish(
            replace(run, refresh=True), "numbers", lambda: run.spark.range(5)
        ).count()
        == 5
    )


@pytest.mark.parametrize(
    "name", ["../up", "a/b", "a b", "_hidden", "a.b.c", "x; DROP TABLE y", ""]
)
def test_publish_rejects_unsafe_target_names(run, name):
    with pytest.raises(ValueError, match="table name"):
        publish(run, name, lambda: run.spark.range(1))


def test_freshness_of_missing_empty_stale_fresh_and_future_targets(spark):
    def make_target(*days):
        return spark.createDataFrame([(day,) for day in days], "dt string")

    targets = {
        "missing": None,
        "empty": make_target(),
        "stale": make_target("2021-04-01", "2021-04-11", None),
        "fresh": make_target("2021-04-14"),
        "ahead": make_target("2021-05-01"),
    }
    assert_rows(
        check_freshness(spark, targets, date(2021, 4, 14)),
        [
            ("missing", False, None, None, "load"),
            ("empty", True, None, None, "load"),
            ("stale", True, "2021-04-11", 3, "load"),
            ("fresh", True, "2021-04-14", 0, "skip"),
            ("ahead", True, "2021-05-01", 0, "skip"),
        ],
    )


def test_freshness_checks_each_source_against_its_own_cadence(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        visit_stats=[
            {"src": "brand", "dt": "2021-04-12"},
            {"src": "platform_login", "dt": "2021-04-02"},
        ],
        plan_figures=[{"src": "forecast", "dt": "2021-04-01"}, {"src": "brand_target"}],
    )
    freshness = warehouse_freshness(spark, source).filter(
        "table_name RLIKE 'visit|plan'"
    )
    assert_rows(
        freshness.select("src", "days_behind", "is_late"),
        [
            ("brand", 0, False),
            ("platform_login", 10, True),
            ("platform_level", None, True),
            ("forecast", 0, False),
        ],
    )


def test_freshness_reads_only_latest_non_empty_partitions(spark, table, tmp_path):
    table_dir = tmp_path / "track_events.parquet"
    events = [
        {"src": "goods", "dt": "2021-04-14"},
        {"src": "platform", "dt": "2021-04-12"},
    ]
    table("track_events", *events).write.partitionBy("dt").parquet(str(table_dir))
    for day in ("2021-04-01", "2021-04-15"):
        (table_dir / f"dt={day}").mkdir()
    # Write a deliberately corrupt file so the job fails if it reads this partition.
    (table_dir / "dt=2021-04-01/part-0.parquet").write_text("broken")
    freshness = warehouse_freshness(spark, str(tmp_path)).filter("last_day IS NOT NULL")
    assert_rows(freshness.select("src", "days_behind"), [("goods", 0), ("platform", 2)])


@pytest.mark.parametrize(
    "job", [platform_mtd_ytd, dimensions.dim_sku_load, brand_complaint_monthly]
)
def test_late_snapshot_leaves_target_unchanged_and_day_pending(run, job):
    published = run_job_on_day(job, run, 15).collect()
    paths_before = set(Path(run.output).rglob("*"))
    late_run_options = {"run_day": date(2021, 4, 20), "refresh": True, "resume": True}
    assert_rows(
        job(run.spark, run.source, output=run.output, **late_run_options), published
    )
    assert published and set(Path(run.output).rglob("*")) == paths_before


def test_repeated_refreshes_load_each_day_once_and_skip_older_days(
    spark, tmp_path, caplog
):
    def trigger_refresh(time: str, *days: int) -> Status:
        brands = [{"brand_id": day, "dt": f"2021-04-{day}"} for day in days]
        source = write_warehouse(tmp_path / f"{len(days)} days", brand_dim=brands)
        time_and_zone = (datetime.fromisoformat(f"2021-04-{time}Z"), "Australia/Sydney")
        outcome = refresh_report(
            spark, source, build_report, "brands", *time_and_zone, output=str(output)
        )
        return outcome.status

    def build_report(run: Run):
        return run.snapshot("brand_dim").select("brand_id")

    output = tmp_path / "output"
    caplog.set_level(logging.INFO, "tallyhouse")
    assert [trigger_refresh("13 22:00", 13), trigger_refresh("14 22:00", 13)] == [
        "loaded",
        "waiting",
    ]
    assert (
        trigger_refresh("14 22:30", 13, 14) == "loaded"
        and "days missing: 1" in caplog.text
    )
    paths_before = set(output.rglob("*"))
    assert [
        trigger_refresh("15 02:00", 13, 14),
        trigger_refresh("13 22:00", 13, 14),
    ] == ["skipped", "skipped"]
    assert set(output.rglob("*")) == paths_before
    assert_rows(Run(spark, "", output=str(output)).target("brands").read(), [(14,)])


def test_export_writes_byte_order_mark_when_enabled(run):
    bom_run = replace(run, byte_order_mark=True)
    loaded_df = publish(
        bom_run, "names", lambda: run.spark.sql("SELECT '茶' AS name, 1 AS n")
    )
    (file,) = list_data_files(Path(run.output, "exports/2021-04-14/names"))
    assert file.read_bytes() == "name,n\n茶,1\n".encode("utf-8-sig")
    assert loaded_df.first().asDict() == {"name": "茶", "n": 1}


def test_back_dated_run_ignores_future_snapshots(run):
    earlier_run = replace(run, run_day=date(2021, 4, 14))
    for back_dated, expected_dt in ((False, "2021-04-17"), (True, "2021-04-13")):
        tickets = replace(earlier_run, back_dated=back_dated).latest_snapshot(
            "aftersale_tickets"
        )
        assert_rows(tickets.select("dt").distinct(), [(expected_dt,)])


@pytest.mark.parametrize(
    ("job", "table", "shape"),
    [
        (dimensions.dim_brand_load, "brand_dim", lambda df: df),
        (dimensions.dim_sku_load, "goods_sku", lambda df: df),
        (dimensions.dim_barcode_load, "goods_sku", dimensions.barcodes),
        (dimensions.dim_category_load, "goods_sku", dimensions.categories),
        (dimensions.dim_spu_load, "goods_sku", dimensions.products),
    ],
)
def test_dimension_loads_only_newer_snapshots(run, caplog, job, table, shape):
    run_job_on_day(job, run, 13)
    with caplog.at_level(logging.INFO, "tallyhouse"):
        run_job_on_day(job, run, 15)
    assert "days missing: 2" in caplog.text

    files_before = list_data_files(run.output)
    run_job_on_day(job, run, 15)
    loaded_df = run_job_on_day(job, run, 14)
    assert list_data_files(run.output) == files_before
    assert_rows(loaded_df, shape(run.snapshot(table)).collect())


def test_empty_dimension_target_is_reloaded(run):
    run.target("dim_category").write(
        dimensions.categories(run.read("goods_sku")).limit(0)
    )
    assert run_job_on_day(dimensions.dim_category_load, run, 1).isEmpty()
    assert not run_job_on_day(dimensions.dim_category_load, run, 15).isEmpty()


def test_resume_loads_late_arriving_snapshot(run, empty):
    for source in (empty, run.source):
        loaded_df = dimensions.dim_brand_load(
            run.spark, source, output=run.output, resume=True
        )
    assert_rows(loaded_df, run.snapshot("brand_dim").collect())


@pytest.mark.parametrize(
    ("job", "src", "rewrites"),
    [
        (dimensions.platform_activity_load, "platform", True),
        (dimensions.promotion_activities_load, "promotion", False),
    ],
)
def test_rerun_overwrites_or_skips_undated_target(run, job, src, rewrites):
    run_job_on_day(job, run, 15)
    files_before = list_data_files(run.output)
    loaded_df = run_job_on_day(job, run, 15)
    assert (list_data_files(run.output) != files_before) == rewrites
    assert_rows(
        loaded_df,
        run.read("promo_activities").filter(f"src = '{src}'").drop("src").collect(),
    )


@pytest.mark.parametrize("failing", [CsvExport, Table])
def test_failed_task_is_retried_once(run, monkeypatch, failing):
    fail_once(monkeypatch, failing, "write", ConnectionError("lost"), after=True)
    assert run_job(run, build_archive_job(run, "seller_topic")).status is Status.LOADED
    assert_rows(
        run.target("seller_topic").read(), run.snapshot("seller_topic").collect()
    )


def test_run_jobs_reports_failure_and_continues_after_retries_are_exhausted(run):
    attempts = []

    def raise_connection_error():
        attempts.append(1)
        raise ConnectionError("no route")

    jobs = [
        LoadJob("first", raise_connection_error),
        LoadJob("second", lambda: run.spark.range(1)),
    ]
    first, second = run_jobs(run, jobs)
    assert len(attempts) == 2
    assert (first.status, first.reason) == (Status.FAILED, "ConnectionError: no route")
    assert second.status is Status.LOADED
    assert not run.target("first").exists()


@pytest.mark.parametrize(
    ("owner", "method", "after", "left_of_orders"),
    [
        pytest.param(
            CsvExport, "_finish", False, ["export", "load"], id="during the export"
        ),
        pytest.param(Table, "write", False, ["load"], id="before the load"),
        pytest.param(Table, "write", True, ["load"], id="before the load is noted"),
    ],
)
def test_resume_after_interruption_loads_each_row_exactly_once(
    run, monkeypatch, owner, method, after, left_of_orders
):
    def run_pending_tasks() -> list[tuple[str, str]]:
        tasks = []
        jobs = [build_archive_job(run, table) for table in ARCHIVED_TABLES]
        resume_daily_jobs(run, jobs, on_task_end=lambda *task: tasks.append(task))
        return tasks

    fail_once(monkeypatch, owner, method, SystemExit(), after=after, call=2)
    with pytest.raises(SystemExit):
        run_pending_tasks()
    assert run_pending_tasks() == [
        *(("order_goods", task) for task in left_of_orders),
        ("aftersale_tickets", "export"),
        ("aftersale_tickets", "load"),
    ]
    assert run_pending_tasks() == []
    for table in ARCHIVED_TABLES:
        assert_rows(run.target(table).read(), run.snapshot(table).collect())


def test_archive_adds_one_snapshot_per_day(run):
    for day in (14, 15, 14):
        counts = run_job_on_day(snapshot_archive, run, day)
    tickets = run.read("aftersale_tickets").filter("dt IN ('2021-04-13', '2021-04-14')")
    assert_rows(run.target("aftersale_tickets").read(), tickets.collect())
    daily_counts = counts.filter("table = 'aftersale_tickets'").drop("table")
    assert_rows(daily_counts, tickets.groupBy("dt").count().collect())


def test_archive_loads_remaining_tables_before_raising_on_failure(run):
    with pytest.raises(RuntimeError, match="no_such_table"):
        snapshot_archive(
            run.spark, run.source, ["no_such_table", "brand_dim"], output=run.output
        )
    assert run.target("brand_dim").exists()
