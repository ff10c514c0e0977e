"""Slices of the pre-aggregated trade summaries, with columns renamed for the dashboards.

The summaries include subtotal rows, where a dimension is 0. Values pass through unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyhouse.functions.codes import ALL, decode, is_own_brand
from tallyhouse.functions.periods import REPORT_START_DATE, iso_week_label, year_start
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.snapshots import read_since
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

GIFT_PACK_GOODS_TYPE = 2


def get_daily_watchlist_stats(
    trade_stats: DataFrame, skus: DataFrame, start_date: date
) -> DataFrame:
    """Return daily detail rows, excluding subtotals, once per matching active SKU on the watchlist."""
    details = read_since(
        _filter_channel_totals(trade_stats, "barcode_day"), start_date
    ).filter(is_own_brand())
    for dimension in ("brand_id", "is_new_buy", "level_by_order", "goods_type"):
        details = details.filter(col(dimension) != ALL)
    watchlist_skus = skus.filter("is_watched = 'Y' AND del_flag = 0").selectExpr(
        "bar_code AS barcode", "goods_name AS product", "goods_name_en AS product_en"
    )
    labels = {
        "week": iso_week_label(to_date("dt")),
        "customer_type": decode(col("is_new_buy"), {1: "New"}, "Repurchase"),
    }
    return (
        join_dimension(
            details, filter_not_null(watchlist_skus, "barcode"), ["barcode"], "dt"
        )
        .withColumns(labels)
        .selectExpr(
            "dt AS date",
            "week",
            "brand_id",
            "brand_name",
            "barcode",
            "product",
            "product_en",
            "goods_type_desc AS goods_type",
            "level_by_order_desc AS level",
            "customer_type",
            "pmt_gmv AS gmv",
            "pmt_goods_cnt_coll AS unit_sold",
            "pmt_user_cnt AS customer_cnt",
            "pmt_order_cnt AS order_cnt",
            "pmt_goods_cnt_coll AS sku_cnt",
            "pct AS acs",
            "pupo AS aco",
            "pupg AS aus",
            "pot AS aov",
            "pgt AS agv",
        )
    )


def get_monthly_barcode_stats(
    trade_stats: DataFrame, start_month: date = REPORT_START_DATE
) -> DataFrame:
    """Return the monthly summary rows for own-brand barcodes."""
    monthly_stats = _filter_months_with_sales(
        trade_stats, "barcode_month", start_month
    ).filter(is_own_brand())
    return monthly_stats.selectExpr(
        "dt AS month_date",
        "is_new_buy AS is_month_new_buy",
        "level_by_order",
        "goods_type",
        "brand_id",
        "barcode",
        "pmt_gmv AS gmv",
        "pmt_refund_goods_amount AS refund_gmv",
        "pmt_user_cnt AS user_cnt",
        "pmt_order_cnt AS order_cnt",
        "pmt_goods_cnt_coll AS quantity",
        "pct AS acs",
        "pupo AS aco",
    )


def get_monthly_own_brand_stats(
    trade_stats: DataFrame, start_month: date = REPORT_START_DATE
) -> DataFrame:
    """Return the monthly summary rows for own brands."""
    monthly_stats = _filter_months_with_sales(
        trade_stats, "brand_month", start_month
    ).filter(is_own_brand())
    return monthly_stats.selectExpr(
        "dt AS date",
        "brand_id",
        "is_new_buy AS is_new",
        "goods_type AS goods_type_id",
        "level_by_order",
        "pmt_gmv AS gmv",
        "pmt_refund_goods_amount AS refund_gmv",
        "pmt_goods_cnt_coll AS unit_sold",
        "pmt_user_cnt AS customer_cnt",
        "pmt_order_cnt AS order_cnt",
        "pmt_goods_cnt AS sku_cnt",
    )


def get_monthly_shop_stats(
    trade_stats: DataFrame, start_month: date = REPORT_START_DATE
) -> DataFrame:
    """Return the monthly summary rows for the whole shop."""
    return _filter_months_with_sales(
        trade_stats, "platform_month", start_month
    ).selectExpr(
        "dt AS month_date",
        "is_new_buy AS is_new",
        "level_by_order",
        "goods_type",
        "pmt_gmv AS gmv",
        "pmt_refund_goods_amount AS refund_gmv",
        "pmt_user_cnt AS user_cnt",
        "pmt_order_cnt AS order_cnt",
        "pmt_goods_cnt_coll AS quantity",
    )


def barcode_sale_day(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish this year's daily sales of watchlist barcodes, with product names and ISO weeks."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "barcode_sale_day",
        lambda: get_daily_watchlist_stats(
            run.read("trade_stats"), run.snapshot("goods_sku"), year_start(run.run_day)
        ),
    )


def barcode_sale_month(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly own-brand barcode sales by level, goods type and new or returning buyer."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "barcode_sale_month",
        lambda: get_monthly_barcode_stats(run.read("trade_stats"), start_month),
    )


def brand_new_old_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly own-brand sales by level, goods type and new or returning buyer."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "brand_new_old_sales",
        lambda: get_monthly_own_brand_stats(run.read("trade_stats"), start_month),
    )


def platform_new_old_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly shop sales by level, goods type and new or returning buyer."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "platform_new_old_sales",
        lambda: get_monthly_shop_stats(run.read("trade_stats"), start_month),
    )


def _filter_channel_totals(trade_stats: DataFrame, src: str) -> DataFrame:
    """Return one summary's totals across all order environments and platforms, excluding gift packs."""
    return filter_by_source(trade_stats, src).filter(
        f"order_env = {ALL} AND order_platform = {ALL} AND goods_type != {GIFT_PACK_GOODS_TYPE}"
    )


def _filter_months_with_sales(
    trade_stats: DataFrame, src: str, start_month: date
) -> DataFrame:
    monthly_stats = _filter_channel_totals(trade_stats, src).filter(
        col("dt") >= f"{start_month:%Y-%m}"
    )
    return monthly_stats.filter("pmt_gmv > 0")
