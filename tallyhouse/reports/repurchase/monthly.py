"""Monthly own-brand sales, new buyer and next-month repurchase metrics.

Buyers are identified by member (``id_code``). First purchases are determined from the full sales
history, including months before the reporting period, after :func:`read_cohort_sales` has removed
the brands excluded from cohorts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tallyhouse.functions.codes import UNKNOWN, decode, is_own_brand
from tallyhouse.functions.measures import money_sum, safe_divide
from tallyhouse.functions.periods import month_label, month_number
from tallyhouse.operators.cohorts import aggregate_buyer_months, flag_first_lines
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.lines import exclude_brands
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

BRAND_START_DATE = date(2019, 12, 1)
BARCODE_START_DATE = date(2020, 1, 1)

# Gift pack types in priority order; a buyer with several in a month is assigned the first listed.
GIFT_PRECEDENCE = (3, 2, 5, 4, 1)


def compute_brand_repurchase(
    sales: DataFrame, start_month: date = BRAND_START_DATE
) -> DataFrame:
    """Compute sales and repurchase metrics by month and own brand; brand 0 is the total.

    Only own-brand sales are considered, so a first purchase is the first of any own brand.
    """
    return _build_report_with_totals(
        sales.filter(is_own_brand()), "brand_id", start_month
    )


def compute_category_repurchase(
    sales: DataFrame, skus: DataFrame, start_month: date = BRAND_START_DATE
) -> DataFrame:
    """Compute the metrics of :func:`compute_brand_repurchase` by category.

    Buying another own brand in the same category counts as a repurchase. Category 0 is the total,
    and -1 holds SKUs with no category in the ``skus`` snapshot.
    """
    order_lines = sales.filter(is_own_brand())
    categories = skus.select("sku_id", "cate_id")
    order_lines = join_dimension(
        order_lines, categories, ["sku_id"], "order_goods_id", "left"
    )
    return _build_report_with_totals(
        order_lines.fillna({"cate_id": UNKNOWN}), "cate_id", start_month
    )


def compute_barcode_repurchase(
    sales: DataFrame, start_month: date = BARCODE_START_DATE
) -> DataFrame:
    """Compute sales and repurchase metrics by month and own-brand barcode.

    First purchases are determined across all brand types, so a member who first bought a
    third-party brand never counts as new. ``platform_new_buyers`` is the monthly total, included
    for comparison.
    """
    barcode_metrics = (
        aggregate_buyer_months(sales, "bar_code", reported=is_own_brand())
        .filter(col("month") >= month_number(start_month))
        .groupBy("month", "bar_code")
        .agg(
            *_sales_metrics(),
            money_sum(expr("if(is_item_first, gmv, 0)")).alias("first_byr_gmv"),
            *_new_buyer_counts(),
            count_if("rebuys_any").alias("platform_rp_buyer_cnt"),
            *_repurchase_metrics(),
            F.sum(when(col("is_first"), col("is_new_buyer").cast("int"))).alias(
                "new_buyers"
            ),
        )
    )
    return (
        barcode_metrics.withColumns(
            {
                "rp_rate": safe_divide("rp_buyer_cnt", "buyer_cnt"),
                "platform_new_buyers": F.sum("new_buyers").over(
                    Window.partitionBy("month")
                ),
            }
        )
        .drop("new_buyers")
        .transform(_add_month_labels)
    )


def compute_repurchase_by_level_and_gift(
    sales: DataFrame, start_month: date = BRAND_START_DATE
) -> DataFrame:
    """Segment :func:`compute_brand_repurchase` by member level, gift pack and purchase flags.

    Each buyer has exactly one segment per brand and month, so the segments sum to that report.
    """
    gift_rank = decode(
        col("upgrade_gift_type"),
        {gift_type: rank for rank, gift_type in enumerate(GIFT_PRECEDENCE)},
    )
    rank_cols = {"level_by_order": col("level_by_order_new"), "gift_rank": gift_rank}
    order_lines = sales.filter(is_own_brand()).withColumns(rank_cols)
    buyer_months = aggregate_buyer_months(
        order_lines, "brand_id", pooled=True, least=list(rank_cols)
    )
    gift_type = decode(col("gift_rank"), dict(enumerate(GIFT_PRECEDENCE)), 0)
    flags = _cast_flags_to_int(
        is_first_order="is_first",
        is_first_brand_order="is_item_first",
        is_first_brand_order_strict="is_leading",
        platform_re_purchase="rebuys_any",
        re_purchase="rebuys_item",
    )
    return (
        buyer_months.filter(col("month") >= month_number(start_month))
        .groupBy(
            "month",
            "brand_id",
            "level_by_order",
            gift_type.alias("upgrade_gift_type"),
            *flags,
        )
        .agg(*_sales_metrics())
        .transform(_add_month_labels)
    )


def read_cohort_sales(run: Run) -> DataFrame:
    """Read sales as of yesterday, dropping the brands excluded from cohort analysis."""
    return exclude_brands(run.sales(), run.policy.brands_outside_cohorts)


def brand_repurchase_monthly(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly sales, new buyers and next-month repurchases for each own brand."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(BRAND_START_DATE)
    return publish(
        run,
        "brand_repurchase_monthly",
        lambda: compute_brand_repurchase(read_cohort_sales(run), start_month),
    )


def barcode_repurchase_monthly(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Publish monthly sales, new buyers and next-month repurchases for each own-brand barcode."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(BARCODE_START_DATE)
    return publish(
        run,
        "barcode_repurchase_monthly",
        lambda: compute_barcode_repurchase(read_cohort_sales(run), start_month),
    )


def brand_level_gift_cells(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly own-brand sales by level, gift pack, first purchase and repurchase."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(BRAND_START_DATE)
    return publish(
        run,
        "brand_level_gift_cells",
        lambda: compute_repurchase_by_level_and_gift(
            read_cohort_sales(run), start_month
        ),
    )


def category_repurchase_monthly(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Compute monthly own-brand sales, new buyers and repurchases for each category."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(BRAND_START_DATE)
    return compute_category_repurchase(
        read_cohort_sales(run), run.snapshot("goods_sku"), start_month
    )


def first_order_line_flags(spark: SparkSession, source: str, **options) -> DataFrame:
    """Flag each member's first-purchase order lines at platform, brand and barcode level."""
    flags = _cast_flags_to_int(
        is_first_order="is_first",
        is_first_brand_order="is_brand_first",
        is_first_barcode_order="is_barcode_first",
        is_leading="is_leading",
    )
    order_lines = read_cohort_sales(Run(spark, source, **options))
    return flag_first_lines(order_lines).select(
        "order_goods_id", "order_id", "id_code", *flags
    )


def _build_report_with_totals(
    order_lines: DataFrame, item_col: str, start_month: date
) -> DataFrame:
    return (
        aggregate_buyer_months(order_lines, item_col, pooled=True)
        .filter(col("month") >= month_number(start_month))
        .groupBy("month", item_col)
        .agg(
            *_sales_metrics(),
            *_new_buyer_counts(),
            *_repurchase_metrics(),
            count_if("rebuys_any").alias("platform_rp_buyer_cnt"),
            count_if(col("rebuys_item") & col("is_item_first")).alias(
                "brd_new_rp_buyer_cnt"
            ),
        )
        .withColumn("rp_rate", safe_divide("rp_buyer_cnt", "buyer_cnt"))
        .withColumn(
            "platform_rp_rate", safe_divide("platform_rp_buyer_cnt", "buyer_cnt")
        )
        .transform(_add_month_labels)
    )


def _sales_metrics() -> list[Column]:
    return [
        money_sum("gmv").alias("gmv"),
        count("*").alias("buyer_cnt"),
        F.sum("order_cnt").alias("order_cnt"),
        F.sum("quantity").alias("quantity"),
        money_sum("paid_amount").alias("paid_amount"),
        money_sum("refund_gmv").alias("refund_gmv"),
    ]


def _new_buyer_counts() -> list[Column]:
    return [
        count_if("is_item_first").alias("first_byr_cnt"),
        count_if("is_first").alias("platform_first_byr_cnt"),
        count_if("is_leading").alias("platform_new_led_cnt"),
    ]


def _repurchase_metrics() -> list[Column]:
    return [
        money_sum("rp_gmv").alias("rp_gmv"),
        count_if("rebuys_item").alias("rp_buyer_cnt"),
        F.sum("rp_order_cnt").alias("rp_order_cnt"),
        F.sum("rp_quantity").alias("rp_quantity"),
        money_sum("rp_paid_amount").alias("rp_paid_amount"),
    ]


def _cast_flags_to_int(**flags: str) -> list[Column]:
    return [
        col(source_col).cast("int").alias(alias) for alias, source_col in flags.items()
    ]


def _add_month_labels(report: DataFrame) -> DataFrame:
    month = col("month")
    labels = month_label(month).alias("stat_date"), month_label(month + 1).alias(
        "rp_month"
    )
    return report.select(*labels, "*").drop("month")
