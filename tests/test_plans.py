"""Tests for query plan properties that matter at cluster scale but don't show in small results."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import expr

from tallyhouse import catalog
from tallyhouse.operators import cohorts, joins
from tallyhouse.reports.repurchase.monthly import compute_brand_repurchase
from tallyhouse.reports.sales.rollups import count_buyers_and_sellers
from tallyhouse.reports.traffic.visitors import count_distinct_visitors
from tallyhouse.sources.csv_files import CsvExport
from tests.support import assert_rows, physical_plan

REPORT_JOBS = [
    job
    for job in catalog.JOBS.values()
    if job.__module__.startswith("tallyhouse.reports")
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
    "Limit ",
)


class ExportIntercepted(BaseException):
    """Raised to abort a load job before export and capture the DataFrame it would have written."""


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_report_plan_has_no_unscalable_operators_or_forced_broadcasts(
    spark, awkward, monkeypatch, setting, job
):
    def intercept_export(export, df):
        raise ExportIntercepted(df)

    monkeypatch.setattr(CsvExport, "write", intercept_export)
    # Simulate every table being too large to broadcast.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = job(spark, awkward)
    except ExportIntercepted as exc:
        (df,) = exc.args
    plan = physical_plan(df).replace("WindowGroupLimit", "")
    assert [op for op in (*UNSCALABLE_OPERATORS, "Broadcast") if op in plan] == []


def test_scan_uses_predicate_pushdown_and_column_pruning(run):
    plan = physical_plan(compute_brand_repurchase(run.sales()))
    for filters in re.findall(r"PushedFilters: (.*)", plan):
        assert (
            "EqualTo(dt,2021-04-14)" in filters and "EqualTo(brand_type,1)" in filters
        )
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schemas and not any(
        "brand_name" in schema or "user_id" in schema for schema in read_schemas
    )


def test_skewed_order_id_is_salted_without_changing_result(run, monkeypatch):
    sales = run.sales().withColumn(
        "order_id", expr("if(order_id % 3 = 0, 0, order_id)")
    )
    expected = compute_brand_repurchase(sales).collect()
    monkeypatch.setattr(cohorts, "find_skew", partial(joins.find_skew, min_rows=100))
    salted_df = compute_brand_repurchase(sales)
    assert re.search(r"hashpartitioning\(order_id#\w+, _w", physical_plan(salted_df))
    assert_rows(salted_df, expected)


def test_expensive_reports_have_expected_scan_and_shuffle_counts(run, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    reports = (
        compute_brand_repurchase(run.sales()),
        count_buyers_and_sellers(
            run.snapshot("order_goods"), run.snapshot("seller_topic")
        ),
        count_distinct_visitors(
            run.read("track_events"), run.snapshot("brand_dim"), run.run_day
        ),
    )
    plans = map(physical_plan, reports)
    operator_counts = [
        (plan.count(") Scan parquet"), plan.count(") Exchange")) for plan in plans
    ]
    assert operator_counts == [(1, 5), (3, 11), (2, 4)]
