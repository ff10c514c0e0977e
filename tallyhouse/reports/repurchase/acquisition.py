"""Retention and spend of new members (``id_code``), by first-purchase month and product."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, first, when

from tallyhouse.functions.codes import ALL, is_own_brand
from tallyhouse.functions.measures import money_sum_or_zero, safe_divide
from tallyhouse.functions.periods import (
    start_of_day,
    month_label,
    month_number,
    to_month_number,
)
from tallyhouse.operators.joins import find_skew, with_row_hash
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import add_total_rows
from tallyhouse.operators.series import fill_gaps
from tallyhouse.plans.run import Run
from tallyhouse.reports.repurchase.monthly import read_cohort_sales

FOLLOW_UP_DAYS = 180


def compute_cohort_retention(sales: DataFrame, end_month: date) -> DataFrame:
    """Compute monthly retention and GMV by own brand (0 for all) and first-purchase month."""
    order_lines = filter_not_null(sales, "id_code").filter(is_own_brand())
    cohort_activity = (
        add_total_rows(order_lines, "brand_id", ALL)
        .groupBy("id_code", "brand_id", to_month_number("created_at").alias("month"))
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("id_code", "brand_id"))
        )
        .groupBy("brand_id", "cohort", "month")
        .agg(count("*").alias("active_buyers"), money_sum_or_zero("gmv").alias("gmv"))
    )
    cohort_keys = ["brand_id", "cohort"]
    cohort_size = first("active_buyers").over(
        Window.partitionBy(*cohort_keys).orderBy("month")
    )
    return fill_gaps(
        cohort_activity.withColumn("cohort_size", cohort_size),
        cohort_keys,
        "month",
        month_number(end_month),
        zeros=["active_buyers", "gmv"],
    ).select(
        "brand_id",
        month_label(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "cohort_size",
        "active_buyers",
        "gmv",
        safe_divide("active_buyers", "cohort_size").alias("retention"),
    )


def compute_first_purchase_metrics(
    sales: DataFrame, run_day: date, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute new buyers per barcode and their spend over the next ``follow_up_days``.

    Each member is attributed to the barcode with the highest line amount in their first purchase.
    Tied barcodes each get full credit. Members whose first purchase was less than
    ``follow_up_days`` ago are excluded, so every member has a complete follow-up period.
    """
    order_lines = filter_not_null(sales, "id_code")
    first_purchases = (
        order_lines.filter(
            col("created_at") < start_of_day(run_day - timedelta(follow_up_days))
        )
        .groupBy("id_code")
        .agg(F.min("created_at").alias("started_at"))
    )
    (member_skew,) = find_skew(order_lines, ["id_code"])
    is_first_purchase = col("created_at") == col("started_at")
    # One row per member and first-purchase barcode; later lines are grouped under a null barcode.
    member_barcodes = (
        member_skew.lookup(
            with_row_hash(order_lines, "order_goods_id"), first_purchases
        )
        .filter(col("created_at") <= col("started_at") + timedelta(follow_up_days))
        .groupBy("id_code", when(is_first_purchase, col("bar_code")).alias("bar_code"))
        .agg(
            F.max(when(is_first_purchase, col("order_goods_amount"))).alias("amount"),
            bool_or(~is_first_purchase).alias("returned"),
            F.sum(when(~is_first_purchase, col("gmv"))).alias("later_gmv"),
        )
    )
    member_window = Window.partitionBy("id_code")
    attributed_barcodes = member_barcodes.withColumns(
        {
            "leads": col("amount") == F.max("amount").over(member_window),
            "returned": bool_or("returned").over(member_window),
            "later_gmv": F.sum("later_gmv").over(member_window),
        }
    ).filter("leads AND bar_code IS NOT NULL")
    return (
        attributed_barcodes.groupBy("bar_code")
        .agg(
            count("*").alias("new_buyers"),
            count_if("returned").alias("returned_buyers"),
            money_sum_or_zero("later_gmv").alias("later_gmv"),
        )
        .withColumn("return_rate", safe_divide("returned_buyers", "new_buyers"))
        .withColumn("gmv_per_new_buyer", safe_divide("later_gmv", "new_buyers"))
    )


def cohort_retention(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute retention over time for each own brand's monthly cohorts of new buyers."""
    run = Run(spark, source, **options)
    return compute_cohort_retention(read_cohort_sales(run), run.yesterday)


def entry_product_value(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute the members acquired through each barcode and their spend in the next 180 days."""
    run = Run(spark, source, **options)
    return compute_first_purchase_metrics(run.sales(), run.run_day)
