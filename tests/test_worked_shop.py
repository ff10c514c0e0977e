"""Tests that compare reports with hand-calculated results for a small sample shop.

Member 1 (China) buys brand 1 in December, January and April, and brand 2 in March. Member 2
(Australia) buys brand 1 once, in January. Member 3 has no orders and is not in February's snapshot.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans.run import Run
from tallyhouse.reports.repurchase.acquisition import compute_first_purchase_metrics
from tests.support import assert_rows, make_sale, write_warehouse

YESTERDAY = {"dt": "2021-04-14"}


def make_rows(columns: str, *values: tuple, **shared: object) -> list[dict]:
    return [shared | dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    order_lines = make_rows(
        "order_id user_id at brand_id gmv grow_or_sup_id_code_bo share_income",
        (1, 1, "2020-12-10", 1, 10, 8, 1),
        (2, 1, "2021-01-05", 1, 20, 9, 2),
        (3, 2, "2021-01-05", 1, 40, 9, 4),
        (4, 1, "2021-03-20", 2, 80, 9, None),
        (5, 1, "2021-04-01", 1, 160, 9, None),
        level_by_order_new=2,
        brand_name="Alder",
    )
    levels_by_day = {
        "2021-01-31": {1: 1, 2: 2, 3: 1},
        "2021-02-28": {1: 2, 2: 2},
        "2021-03-31": {1: None, 3: 1, 4: 1},
    }
    members = [
        {"dt": day, "id_code": member_id, "member_level": level}
        for day, member_levels in levels_by_day.items()
        for member_id, level in member_levels.items()
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("shop"),
        order_goods=[
            make_sale(**row, id_code=row["user_id"], sku_id=row["brand_id"])
            for row in order_lines
        ],
        seller_topic=members
        + make_rows("id_code user_area", (1, "中国区"), (2, "澳新区"), **YESTERDAY),
        brand_dim=make_rows("brand_id", (1,), **YESTERDAY),
        goods_sku=make_rows(
            "sku_id spu_id brand_id",
            (1, 1, 1),
            (2, 2, 2),
            cate_id=5,
            brand_type=1,
            **YESTERDAY,
        ),
        aftersale_tickets=make_rows(
            "ticket_id order_sn gd_cate_level1_id gd_cate_level1_name tickets_goods_count",
            (1, 2, 557, "Quality", 1),
            (2, 2, 557, "Quality", 2),
            (3, 3, 1, None, 4),
            tickets_goods_sku_id=1,
            goods_bar_code="012",
            brand_type=1,
            paid_at=datetime(2021, 1, 5),
            **YESTERDAY,
        ),
        track_events=make_rows(
            "event_id src user_id brand_id event_time event_type",
            (1, "goods", 1, "1", datetime(2021, 4, 13, 9, 50), "Browse"),
            (2, "goods", 1, "99", datetime(2021, 4, 13, 10, 20), "PaySuc"),
            (3, "goods", 2, "0001", datetime(2021, 4, 1, 9), "Browse"),
            (4, "platform", 1, None, datetime(2021, 4, 13, 10, 50, 0, 1), "Home"),
            bar_code="012",
            **YESTERDAY,
        ),
        level_applications=make_rows(
            "id_code audit_status audit_at",
            (1, 1, datetime(2021, 2, 3)),
            (2, 1, datetime(2021, 1, 3)),
            (2, 1, datetime(2021, 2, 3)),
            (3, 2, datetime(2021, 2, 3)),
            applay_level=2,
            **YESTERDAY,
        ),
        plan_figures=[
            *make_rows(
                "plan_month target_gmv",
                ("2021-01", Decimal(120)),
                ("2021-04", Decimal(80)),
                src="brand_target",
                brand_id="1",
            ),
            *make_rows(
                "plan_month primary_person", ("2021-02", 4), src="member_target"
            ),
            *make_rows(
                "brand_id gmv",
                ("4", Decimal(10)),
                ("0000", Decimal(5)),
                src="forecast",
                dt="2021-01-01",
                predict_time="2021-02-01",
            ),
        ],
    )


# Maps job name to (row filter, selected columns, expected rows). Monetary totals are cast to int.
WORKED_EXAMPLES = {
    "order_rollup": (
        "prod_dim_level = 'brand' AND brand_id = 1 AND date LIKE '2021-01%'",
        "date_dim_level, is_new_buyer, user_region, int(gmv), buyer_count, seller_count",
        [
            ("day", "Old User", "CN", 20, 1, 1),
            ("day", "New User", "ANZ", 40, 1, 1),
            ("month", "Old User", "CN", None, 1, 1),
            ("month", "New User", "ANZ", None, 1, 1),
            ("year", "Old User", "CN", None, 1, 1),
            ("year", "New User", "ANZ", None, 1, 1),
        ],
    ),
    "uv_rollup": (
        "date_dim_level IN ('month', 'hour') OR prod_dim_level = 'all brands'",
        "prod_dim_level, datetime, brand_id, uv",
        [
            ("brand", "2021-04-01 00:00", 1, 2),
            ("brand", "2021-04-01 00:00", None, 1),
            ("brand", "2021-04-13 09:00", 1, 1),
            ("brand", "2021-04-13 10:00", None, 1),
            ("brand group", "2021-04-01 00:00", None, 2),
            ("brand group", "2021-04-13 09:00", None, 1),
            ("brand group", "2021-04-13 10:00", None, 1),
            ("all brands", "2021-01-01 00:00", None, 1),
            ("all brands", "2021-04-01 00:00", None, 1),
            ("all brands", "2021-04-14 00:00", None, 1),
            ("all brands", "2021-04-13 10:00", None, 1),
        ],
    ),
    "visit_sessions": (
        "true",
        "user_id, minute(session_end), event_cnt, barcode_cnt, is_paid",
        [(1, 20, 2, 1, True), (1, 50, 1, 0, False), (2, 0, 1, 1, False)],
    ),
    "brand_return": (
        "true",
        "date, brand_id, cycle, user_pool, ret_user_cnt, ret_user_cnt_all, ret_rate",
        [("2021-03", 1, 1, 2, 0, 1, 0.0), ("2021-04", 1, 1, 2, 1, 1, 0.5)],
    ),
    "brand_repurchase_rates": (
        "brand_id = 1 AND level_by_order = 0",
        "date, user_cnt, m_rep_user_cnt, q_rep_user_cnt, y_rep_rate",
        [
            ("2020-12", 1, 1, 1, 1.0),
            ("2021-01", 2, 0, 1, 0.5),
            ("2021-04", 1, 0, 0, 0.0),
        ],
    ),
    "brand_repurchase_windows": (
        "month_code <= '2021-01' AND rp_type IN ('monthly', 'yearly')",
        "month_code, rp_type, payment_user_count, rp_user_count, rp_order_count, rp_gmv_per",
        [
            ("2020-12", "monthly", 1, 1, 1, 20.0),
            ("2020-12", "yearly", 1, 1, 2, 180.0),
            ("2021-01", "monthly", 2, 0, 0, None),
            ("2021-01", "yearly", 2, 1, 1, 160.0),
        ],
    ),
    "brand_sharer": (
        "true",
        "month, total_sharer, active_sharer, success_shared, sharer_avg_income",
        [("2020-12", 1, 1, 1, 1.0), ("2021-01", 2, 1, 2, 6.0)],
    ),
    "brand_complaint_monthly": (
        "stat_date = '2021-01'",
        "cate_name, gd_cate_level1_name, ticket_count, order_count, tickets_goods_count",
        [("Unsorted", "Quality", 2, 1, 3), ("Unsorted", "Others", 1, 1, 4)],
    ),
    "barcode_quality_complaint": (
        "true",
        "*",
        [("012", "2021-01", "Quality", "Others", 2, 1, 3)],
    ),
    "barcode_complaint_rate": (
        "stat_date = '2021-01'",
        "order_cnt, complaint_order_cnt, quality_order_cnt, ticket_cnt, quality_rate",
        [(2, 2, 1, 3, 0.5)],
    ),
    "target_attainment": (
        "brand_id = 1",
        "month, int(actual_ytd), attainment, attainment_ytd",
        [
            ("2021-01", 60, 0.5, 0.5),
            ("2021-02", 60, None, 0.5),
            ("2021-03", 60, None, 0.5),
            ("2021-04", 220, 2.0, 1.1),
        ],
    ),
    "recruit_attainment": ("level = 2", "*", [("2021-02", 2, 4, 1, 0.25)]),
    "finance_forecast_next_month": (
        "true",
        "brand_id, int(predicted_gmv)",
        [(0, 15), (4, 10)],
    ),
    "cohort_retention": (
        "brand_id = 0 AND cohort_month = '2020-12'",
        "months_since, int(gmv), retention",
        [(0, 10, 1.0), (1, 20, 1.0), (2, 0, 0.0), (3, 80, 1.0), (4, 160, 1.0)],
    ),
    "brand_reach_daily": (
        "stat_date IN ('2021-02-03', '2021-02-04', '2021-03-20')",
        "day(stat_date), brand_id, buyers_to_date, buyers_30d, reach_to_date, reach_30d",
        [
            (3, 1, 2, 2, 1.0, 1.0),
            (4, 1, 2, 0, 1.0, None),
            (20, 1, 2, 0, 1.0, 0.0),
            (20, 2, 1, 1, 0.5, 1.0),
        ],
    ),
    "category_repurchase_monthly": (
        "cate_id = 5",
        "stat_date, buyer_cnt, first_byr_cnt, rp_buyer_cnt, int(rp_gmv)",
        [
            ("2020-12", 1, 1, 1, 20),
            ("2021-01", 2, 1, 0, None),
            ("2021-03", 1, 0, 1, 160),
            ("2021-04", 1, 0, 0, None),
        ],
    ),
    "brand_penetration_by_level": (
        "pene_type IS NOT NULL",
        "month(dt), brand_id, pene_type, user_count, payment_user_count",
        [
            (1, 1, 0, 3, 2),
            (1, 1, 1, 2, 1),
            (1, 1, 2, 1, 1),
            (2, 1, 0, 2, 2),
            (2, 1, 2, 2, 2),
            (3, 1, 0, 3, 1),
            (3, 2, 0, 3, 1),
        ],
    ),
    "seller_level_flows": (
        "member_cnt = 1",
        "month, move, level_pre, level_post",
        [
            ("2021-02", "rose", 1, 2),
            ("2021-02", "stayed", 2, 2),
            ("2021-02", "absent", 1, None),
            ("2021-03", "unknown", 2, None),
            ("2021-03", "absent", 2, None),
            ("2021-03", "returned", None, 1),
            ("2021-03", "joined", None, 1),
        ],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_report_matches_hand_calculated_results(spark, shop, name):
    predicate, columns, expected = WORKED_EXAMPLES[name]
    assert_rows(
        JOBS[name](spark, shop).filter(predicate).selectExpr(*columns.split(", ")),
        expected,
    )


def test_first_purchase_metrics_include_only_members_with_full_180_day_window(
    spark, shop
):
    sales_df = Run(spark, shop).sales()
    assert_rows(
        compute_first_purchase_metrics(sales_df, date(2021, 7, 1)),
        [("012", 1, 1, Decimal(260), 1.0, 260.0)],
    )
    assert_rows(
        compute_first_purchase_metrics(sales_df, date(2021, 8, 1)),
        [("012", 2, 1, Decimal(260), 0.5, 130.0)],
    )
