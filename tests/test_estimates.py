"""Test the approximate, sketch-based reports against exact counts."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyhouse.operators.lines import filter_not_null
from tallyhouse.plans.run import Run
from tallyhouse.reports.scorecard.overlap import (
    brand_buyer_overlap_approx,
    shared_buyers,
)
from tallyhouse.reports.traffic.visitors import (
    build_daily_visitor_sketches,
    merge_visitor_sketches,
    uv_rollup_approx,
)
from tests.support import (
    assert_rows,
    run_sql,
    get_sample_warehouse_path,
    get_sql_path,
    write_warehouse,
)


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def source(request) -> str:
    if request.param.startswith("sf"):
        return get_sample_warehouse_path(request.param)
    return request.getfixturevalue(request.param)


def test_approx_uv_matches_exact_groups_and_is_within_tolerance(spark, source):
    _, rows = run_sql(
        source, get_sql_path(uv_rollup_approx, "exact_visitors_by_arrival").read_text()
    )
    exact_counts = {row[:-1]: row[-1] for row in rows}
    estimates = uv_rollup_approx(spark, source).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row.uv == pytest.approx(exact_counts[row[:-1]], rel=0.03, abs=1)


def test_visitor_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "'goods' AS src",
        "'4' AS brand_id",
        "concat('2021-01-0', 1 + id div 200000) AS dt",
        "id % 300000 AS user_id",
    )
    sketches = build_daily_visitor_sketches(events)
    assert sketches.agg(F.max(length("visitors"))).first()[0] < 17_000
    for row in merge_visitor_sketches(sketches).collect():
        exact_count = 200_000 if row.date_dim_level == "day" else 300_000
        assert row.uv == pytest.approx(exact_count, rel=0.03)


def test_approx_uv_reuses_stored_sketches_and_adds_late_arriving_days(spark, tmp_path):
    def estimate_uv(name: str, visitors: dict[str, int]):
        events = [
            {"src": "platform", "dt": dt, "user_id": user}
            for dt, user in visitors.items()
        ]
        source = write_warehouse(tmp_path / name, track_events=events)
        return uv_rollup_approx(spark, source, output=str(tmp_path / "output"))

    estimate_uv("first", {"2021-01-05": 1, "2021-02-05": 2})
    incremental_df = estimate_uv(
        "without-january", {"2021-02-05": 2, "2021-02-06": 3, "2021-03-01": 3}
    )
    assert incremental_df.filter("date_dim_level = 'year'").first().uv == 3
    late_arrival_df = estimate_uv(
        "a-late-day", {"2021-01-05": 7, "2021-01-06": 8, "2021-03-01": 9}
    )
    assert late_arrival_df.filter("date_dim_level = 'day'").count() == 5
    assert late_arrival_df.filter("date_dim_level = 'year'").first().uv == len(
        {1, 2, 3, 8, 9}
    )


def test_buyer_overlap_is_exact_for_small_brands(spark, source):
    buyers = {}
    order_lines = filter_not_null(
        Run(spark, source).sales(), "brand_id", "user_id"
    ).filter("brand_type = 1")
    for brand, user in order_lines.select("brand_id", "user_id").collect():
        buyers.setdefault(brand, set()).add(user)
    assert_rows(
        brand_buyer_overlap_approx(spark, source),
        [
            (a, b, len(buyers[a]), len(buyers[b]), len(buyers[a] & buyers[b]))
            for a, b in combinations(sorted(buyers), 2)
        ],
    )


def test_buyer_overlap_is_within_tolerance_for_large_brands(spark):
    buyers = {1: range(200_000), 2: range(150_000, 400_000), 3: range(390_000, 420_000)}
    brands = spark.createDataFrame(
        [(brand, users[0], users[-1]) for brand, users in buyers.items()],
        "brand_id bigint, low bigint, high bigint",
    )
    sales = brands.selectExpr(
        "brand_id", "1 AS brand_type", "explode(sequence(low, high)) user_id"
    )
    pairs = shared_buyers(sales).collect()
    assert len(pairs) == 3
    for pair in pairs:
        a = set(buyers[pair.brand_a])
        b = set(buyers[pair.brand_b])
        assert (pair.buyers_a, pair.buyers_b) == pytest.approx(
            (len(a), len(b)), rel=0.03
        )
        assert pair.shared_buyers == pytest.approx(len(a & b), abs=0.01 * len(a | b))
