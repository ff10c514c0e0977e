"""Example-based tests for report business rules, including non-default run days."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.reports.repurchase.monthly import (
    compute_barcode_repurchase,
    compute_brand_repurchase,
    compute_repurchase_by_level_and_gift,
)
from tallyhouse.reports.repurchase.rhythm import compute_mean_purchase_intervals
from tallyhouse.reports.sales.campaigns import compute_campaign_lift
from tallyhouse.reports.sales.to_date import (
    rank_best_sellers,
    compute_shop_totals,
    compute_totals_by_run_day,
)
from tallyhouse.reports.scorecard.quarterly import (
    Quarter,
    compute_brand_buyer_metrics,
    summarize_product_range,
)
from tallyhouse.reports.traffic.conversion import flag_conversions
from tests.support import assert_rows, make_sale

FIRST_QUARTER = Quarter(date(2021, 1, 1))


def test_repurchase_counts_only_next_calendar_month(table):
    sales = table(
        "order_goods",
        make_sale(at="2020-01-31", order_id=1),
        make_sale(at="2020-02-29", order_id=2, gmv=25),
        make_sale(at="2020-04-01", order_id=3),
    )
    report = compute_brand_repurchase(sales).filter("brand_id = 1")
    assert_rows(
        report.select(
            "stat_date", "rp_month", "first_byr_cnt", "rp_buyer_cnt", "rp_gmv"
        ),
        [
            ("2020-01", "2020-02", 1, 1, Decimal(25)),
            ("2020-02", "2020-03", 0, 0, None),
            ("2020-04", "2020-05", 0, 0, None),
        ],
    )


def test_new_buyer_attribution_includes_ties_and_ranks_null_amounts_first(table):
    sales = table(
        "order_goods",
        *(
            make_sale(brand_id=brand, order_goods_amount=amount)
            for brand, amount in [(1, 9), (2, 9), (3, 5)]
        ),
        *(
            make_sale(id_code=2, order_id=2, brand_id=brand, order_goods_amount=amount)
            for brand, amount in [(1, None), (2, 9)]
        ),
    )
    attributed_counts = compute_brand_repurchase(sales).select(
        "brand_id", "platform_new_led_cnt"
    )
    assert_rows(attributed_counts, [(0, 2), (1, 2), (2, 1), (3, 0)])


def test_prior_third_party_purchase_disqualifies_new_buyer_for_barcodes_but_not_brands(
    table,
):
    sales = table(
        "order_goods",
        make_sale(at="2020-01-01", brand_type=0, brand_id=9, bar_code="9"),
        make_sale(at="2020-02-01", order_id=2),
    )
    assert compute_brand_repurchase(sales).first().platform_first_byr_cnt == 1
    barcode_row = compute_barcode_repurchase(sales).first()
    assert (barcode_row.platform_first_byr_cnt, barcode_row.platform_new_buyers) == (
        0,
        None,
    )


def test_level_and_gift_breakdown_sums_to_brand_totals(run):
    keys = ["stat_date", "brand_id"]
    metrics = ["gmv", "buyer_cnt", "order_cnt"]
    totals = (
        compute_repurchase_by_level_and_gift(run.sales())
        .groupBy(keys)
        .agg(*map(F.sum, metrics))
    )
    assert_rows(
        totals, compute_brand_repurchase(run.sales()).select(*keys, *metrics).collect()
    )


@pytest.mark.parametrize(
    ("run_day", "ytd", "mtd"),
    [(date(2021, 1, 1), 0, 0), (date(2021, 3, 1), 30, 0), (date(2021, 3, 2), 40, 10)],
)
def test_prior_year_ytd_and_mtd_cut_off_at_run_month_and_day(table, run_day, ytd, mtd):
    days = ["2020-01-01", "2020-02-28", "2020-02-29", "2020-03-01"]
    sales = table("order_goods", *(make_sale(at=day) for day in days))
    total = compute_shop_totals(sales, run_day).filter("is_total").first()
    assert (total.gmv_y, total.gmv_ytd, total.gmv_mtd) == (40, ytd, mtd)


def test_backfill_matches_daily_run(run):
    day = date(2020, 10, 18)
    backfill_df = compute_totals_by_run_day(run.sales(), last=day, first=day).drop(
        "run_day"
    )
    daily_df = compute_shop_totals(run.sales(), day).filter(
        "is_total AND stat_year = 2020"
    )
    assert_rows(backfill_df, daily_df.select(backfill_df.columns).collect())


def test_purchase_intervals_require_over_100_repeat_buyers_per_barcode(table):
    sales = table(
        "order_goods",
        *(
            make_sale(at=day, user_id=user, bar_code=str(n_buyers), count_coll=2)
            for n_buyers in (100, 101)
            for user in range(n_buyers)
            for day in ("2021-01-01", "2021-01-11", "2021-01-31")
        ),
    )
    assert_rows(
        compute_mean_purchase_intervals(sales, date(2021, 4, 15)),
        [(date(2020, 10, 17), date(2021, 4, 15), "101", 101, 15.0, 2.0)],
    )


def test_rank_best_sellers_returns_top_ten_with_share_of_brand_total(table):
    sales = table("order_goods", *(make_sale(bar_code=f"{i:02d}") for i in range(20)))
    top_ten = rank_best_sellers(sales, date(2021, 4, 15)).select(
        "sales_rank", "bar_code", "brand_share"
    )
    assert_rows(top_ten, [(i + 1, f"{i:02d}", 0.05) for i in range(10)])


def test_gmv_band_lower_bounds_are_inclusive_but_new_product_threshold_is_exclusive(
    table,
):
    amounts = ["9999999.99", "10000000", "100000000", "1000000000"]
    sales = table(
        "order_goods", *(make_sale(bar_code=amount, gmv=amount) for amount in amounts)
    )
    assert summarize_product_range(sales, FIRST_QUARTER).first().asDict() == {
        "brand_id": 1,
        "sku_all": 4,
        "sku_npd": 4,
        "sku_npd_10m": 2,
        "sku_1b": 1,
        "sku_500m": None,
        "sku_100m": 1,
        "sku_10m": 1,
    }


def test_sales_per_buyer_rounds_half_up(table):
    sales = table(
        "order_goods",
        make_sale(user_id=1, gmv="0.01"),
        make_sale(user_id=2, gmv="0.04"),
    )
    assert compute_brand_buyer_metrics(sales, FIRST_QUARTER).first().acs == Decimal(
        "0.03"
    )


def test_conversion_window_is_0_to_168_hours_inclusive(spark, table):
    purchase_time = datetime(2021, 1, 15, 12)
    epsilon = timedelta(microseconds=1)
    window = timedelta(hours=168)
    expected = {
        purchase_time + epsilon: False,
        purchase_time: True,
        purchase_time - window: True,
        purchase_time - window - epsilon: False,
    }
    visits = spark.createDataFrame(
        [(1, 1, 1, event_time) for event_time in expected],
        "event_id bigint, user_id bigint, brand_id bigint, event_time timestamp_ntz",
    )
    flagged_df = flag_conversions(
        visits, table("order_goods", make_sale(at=str(purchase_time)))
    )
    assert_rows(flagged_df.select("event_time", "converted"), expected.items())


def test_open_ended_campaign_ends_at_run_day_with_equal_length_baseline(table):
    activities = table(
        "promo_activities",
        {"activity_id": 1, "src": "platform", "start_time": datetime(2021, 4, 10)},
    )
    amounts = {"04-04": 1, "04-05": 2, "04-10": 4, "04-14": 8, "04-15": 16}
    sales = table(
        "order_goods",
        *(make_sale(at=f"2021-{day}", gmv=gmv) for day, gmv in amounts.items()),
    )
    assert_rows(
        compute_campaign_lift(sales, activities, date(2021, 4, 15)),
        [(1, Decimal(12), 1, 1, Decimal(2), 6.0)],
    )
