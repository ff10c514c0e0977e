"""Tests that merges, backfills and quarantines write the expected rows and preserve other data."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.plans.backfill import append_missing_days, event_backfill
from tallyhouse.plans.merge import (
    MergeMismatchError,
    brand_months,
    validate_merge,
    prepare_order_lines,
    order_snapshot_merge,
    report_restatement,
)
from tallyhouse.plans.quarantine import overlong_value_quarantine, find_oversized_values
from tallyhouse.plans.reconcile import reconcile_partitions
from tallyhouse.plans.run import Run
from tallyhouse.reports.sales.rollups import sales_cube
from tallyhouse.sources.partitioned import PartitionedTable
from tests.support import (
    assert_rows,
    list_data_files,
    fail_once,
    make_sale,
    write_warehouse,
)


def start(job, run, **options):
    return job(run.spark, run.source, output=run.output, **options)


def test_merge_matches_snapshot_and_is_idempotent(run):
    actions = {row.action for row in start(order_snapshot_merge, run).collect()}
    assert actions == {"insert", "update", "delete"}
    table = run.partitioned_table("order_lines", "created_month")
    assert_rows(
        table.read(),
        prepare_order_lines(run.snapshot("order_goods")).distinct().collect(),
    )

    files_before = list_data_files(run.output)
    assert start(order_snapshot_merge, run).isEmpty()
    with pytest.raises(LookupError, match="no snapshot of 2021-04-15"):
        start(order_snapshot_merge, run, run_day=date(2021, 4, 16))
    assert list_data_files(run.output) == files_before


def test_large_merge_limits_rows_per_task(spark, tmp_path, monkeypatch, setting):
    # Simulate an input too large for a broadcast join or the session's shuffle partition count.
    monkeypatch.setattr("tallyhouse.operators.changes.ROWS_PER_TASK", 50)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 2)
    old_rows = [make_sale(dt="2021-03-31", order_goods_id=n) for n in range(1000)]
    new_rows = [make_sale(order_goods_id=n, gmv=10 + n % 2) for n in range(1000)]
    source = write_warehouse(
        tmp_path / "warehouse",
        order_goods=old_rows + new_rows + old_rows[:9] + new_rows[:9],
    )
    original_write = PartitionedTable.replace_partitions
    max_task_sizes = []

    def record_max_task_size(df, task_col):
        counts_df = df.withColumn("task", task_col).groupBy("task").count()
        max_task_sizes.append(counts_df.agg(F.max("count")).first()[0])

    def spy_write(table, df, partitions):
        record_max_task_size(df, spark_partition_id())
        original_write(table, df, partitions)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", spy_write)
    changes_df = order_snapshot_merge(spark, source, output=str(tmp_path / "output"))
    expected_updates = [
        (n, "update", "gmv", Decimal(10), Decimal(11)) for n in range(1, 1000, 2)
    ]
    assert_rows(changes_df, expected_updates)
    # Each diff task writes its changes to a separate file, so the file name identifies the task.
    record_max_task_size(changes_df, input_file_name())
    assert len(max_task_sizes) == 3 and max(max_task_sizes) < 100, max_task_sizes


@pytest.mark.parametrize(
    "stored",
    [
        pytest.param([], id="missing"),
        pytest.param([(1, 5, None)] * 2, id="repeated"),
        pytest.param([(1, 5, None), (2, 5, None)], id="surplus"),
        pytest.param([(1, None, 5)], id="value in another column"),
        pytest.param([(1, 5, 0)], id="zero for null"),
    ],
)
def test_validate_merge_detects_mismatches(spark, stored):
    expected_df = spark.createDataFrame([(1, 5, None)] * 2, "id int, a int, b int")
    validate_merge(expected_df.distinct(), expected_df, ["id"])
    with pytest.raises(MergeMismatchError):
        validate_merge(
            spark.createDataFrame(stored, expected_df.schema), expected_df, ["id"]
        )


@pytest.fixture
def corrected(spark, tmp_path) -> Run:
    """Build a run whose latest snapshot keeps January, updates February, drops March and adds April."""
    old_rows = [
        make_sale(dt="2021-03-31", at=f"2021-0{month}-10") for month in (1, 2, 3)
    ]
    new_rows = [
        make_sale(at="2021-01-10"),
        make_sale(at="2021-02-10", gmv=12),
        make_sale(at="2021-04-10"),
    ]
    source = write_warehouse(tmp_path / "warehouse", order_goods=old_rows + new_rows)
    return Run(spark, source, output=str(tmp_path / "output"))


def test_restatement_rewrites_only_changed_months(corrected):
    assert start(report_restatement, corrected, run_day=date(2021, 4, 1)).isEmpty()
    january_path = Path(corrected.output, "tables/brand_months/stat_date=2021-01")
    january_files = list_data_files(january_path)

    changes_df = start(report_restatement, corrected)
    assert_rows(
        changes_df.select("stat_date", "action", "new_gmv"),
        [
            ("2021-02", "update", Decimal(12)),
            ("2021-03", "delete", None),
            ("2021-04", "insert", Decimal(10)),
        ],
    )
    assert january_files and list_data_files(january_path) == january_files
    report_df = corrected.partitioned_table("brand_months", "stat_date").read()
    assert_rows(report_df, brand_months(corrected.sales()).collect())


def test_cube_rebuild_drops_stale_months(corrected):
    start(sales_cube, corrected, run_day=date(2021, 4, 1))
    months_df = start(sales_cube, corrected).select("month").distinct()
    assert_rows(months_df, [("2021-01",), ("2021-02",), ("2021-04",)])


def test_interrupted_backfill_resumes_without_gaps_duplicates_or_rewrites(
    run, monkeypatch
):
    events_df = run.read("track_events")
    target = run.partitioned_table("track_events", "dt")
    target.overwrite(events_df.filter("dt <= '2021-03-31' AND dt != '2021-02-10'"))
    files_before = list_data_files(run.output)

    fail_once(
        monkeypatch,
        PartitionedTable,
        "replace_partitions",
        SystemExit(),
        after=True,
        call=2,
    )
    with pytest.raises(SystemExit):
        append_missing_days(events_df, target, run.yesterday, days_per_write=1)
    # Simulate a partial write: the second day's partition directory exists but has no data files.
    for file in list_data_files(f"{target.folder.path}/dt=2021-04-07"):
        file.unlink()
    assert_rows(
        start(event_backfill, run).select("dt"), [("2021-04-07",), ("2021-04-14",)]
    )
    assert start(event_backfill, run).isEmpty()
    assert_rows(target.read(), events_df.filter("dt <= '2021-04-14'").collect())
    assert files_before <= list_data_files(run.output)


def test_union_of_target_and_quarantine_matches_snapshot(run):
    start(overlong_value_quarantine, run)
    valid_df = run.target("tickets").read()
    quarantined_df = run.target("tickets_quarantine").read()
    assert find_oversized_values(valid_df, "ticket_id").isEmpty()
    assert not quarantined_df.isEmpty()
    assert_rows(
        valid_df.union(quarantined_df), run.snapshot("aftersale_tickets").collect()
    )


def test_reconciliation_repairs_only_mismatched_partitions(spark, folder):
    def make_daily_df(**codes_by_day: list):
        rows = [
            (f"2021-01-0{day[1]}", code)
            for day, codes in codes_by_day.items()
            for code in codes
        ]
        return spark.createDataFrame(rows, "dt string, code string")

    source_df = make_daily_df(d1=[None, "7"], d2=["07", "07"], d3=["7"], d4=[""])
    target = PartitionedTable(folder, "dt")
    target.append(make_daily_df(d1=["7", None], d2=["07", "7"], d3=["7"] * 3, d5=["7"]))
    unchanged_files = list_data_files(f"{folder.path}/dt=2021-01-01")
    assert_rows(
        reconcile_partitions(source_df, target),
        [
            ("2021-01-01", 2, 2, 0, 0, "kept", 2),
            ("2021-01-02", 2, 2, 1, 1, "reloaded", 2),
            ("2021-01-03", 1, 3, 0, 2, "reloaded", 1),
            ("2021-01-04", 1, 0, 1, 0, "reloaded", 1),
            ("2021-01-05", 0, 1, 0, 1, "dropped", 0),
        ],
    )
    reconciled_files = list_data_files(folder.path)
    assert {
        row.action for row in reconcile_partitions(source_df, target).collect()
    } == {"kept"}
    assert unchanged_files < reconciled_files == list_data_files(folder.path)
    assert append_missing_days(make_daily_df(d5=["8"]), target, date(2021, 1, 5)) == [
        "2021-01-05"
    ]
