"""RFM metrics and purchase intervals for buyers (``user_id``) of each own-brand barcode."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.codes import has_barcode, is_own_brand
from tallyhouse.functions.measures import money_sum, safe_divide, total
from tallyhouse.functions.periods import ONE_DAY, to_day_number, is_in_date_range
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.series import running_total
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

HISTORY_DAYS = 366
RECENT_DAYS = 180
GAP_PERCENTILES = (25, 50, 90)


def filter_trailing_year(sales: DataFrame, run_day: date) -> DataFrame:
    """Filter sales to the 366 days before ``run_day``."""
    return sales.filter(
        is_in_date_range(
            "created_at", run_day - timedelta(HISTORY_DAYS), run_day - ONE_DAY
        )
    )


def compute_buyer_barcode_rfm(sales: DataFrame, run_day: date) -> DataFrame:
    """Compute RFM metrics per buyer and barcode for the trailing year, plus 180-day frequency."""
    paid_amount = F.sum("order_goods_amount")
    daily_purchases = (
        filter_trailing_year(sales.filter(is_own_brand()), run_day)
        .groupBy("user_id", "bar_code", to_date("created_at").alias("day"))
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("count_coll").alias("units"),
            paid_amount.alias("paid"),
            safe_divide(paid_amount, count("order_goods_amount")).alias(
                "paid_per_line"
            ),
        )
    )
    first_purchase_date = F.min("day")
    last_purchase_date = F.max("day")
    is_recent = col("day") > run_day - timedelta(RECENT_DAYS)
    return daily_purchases.groupBy("user_id", "bar_code").agg(
        first_purchase_date.alias("min_create_date"),
        last_purchase_date.alias("max_create_date"),
        datediff(last_purchase_date, first_purchase_date).alias("time_gap"),
        datediff(lit(run_day), last_purchase_date).alias("recency"),
        F.sum("orders").alias("order_cnt"),
        F.sum("units").alias("quantity"),
        total(when(is_recent, col("orders"))).alias("order_cnt_180d"),
        count("*").alias("order_days"),
        count_if(is_recent).alias("order_days_180d"),
        money_sum("paid").alias("sum_paid_amount"),
        safe_divide(F.sum("paid"), count("paid")).alias("avg_day_paid_amount"),
        avg("paid_per_line").alias("avg_brand_order_paid_amount"),
    )


def compute_mean_purchase_intervals(
    sales: DataFrame, run_day: date, buyer_threshold: int = 100
) -> DataFrame:
    """Compute repeat buyers' mean days between purchases and units per purchase day, by barcode.

    Barcodes with ``buyer_threshold`` or fewer repeat buyers are excluded as too noisy.
    ``start_date`` and ``end_date`` only label the report; it always covers the last 366 days.
    """
    return (
        compute_buyer_barcode_rfm(sales, run_day)
        .filter("order_days > 1")
        .groupBy("bar_code")
        .agg(
            count("*").alias("rp_byr_cnt"),
            avg(safe_divide("time_gap", col("order_days") - 1)).alias("avg_rp_window"),
            avg(safe_divide("quantity", "order_days")).alias("avg_rp_quantity"),
        )
        .filter(col("rp_byr_cnt") > buyer_threshold)
        .select(
            lit(run_day - timedelta(RECENT_DAYS)).alias("start_date"),
            lit(run_day).alias("end_date"),
            "*",
        )
    )


def compute_purchase_interval_percentiles(sales: DataFrame) -> DataFrame:
    """Compute percentiles of the days between a buyer's consecutive purchase dates, by barcode.

    Intervals are whole days, so the date range bounds the number of histogram bins. The histogram
    is mergeable like a quantile sketch but gives exact percentiles.
    """
    purchase_days = (
        filter_not_null(sales, "user_id")
        .filter(is_own_brand() & has_barcode())
        .select("user_id", "bar_code", to_day_number("created_at").alias("day"))
        .distinct()
    )
    previous_day = lag("day").over(
        Window.partitionBy("user_id", "bar_code").orderBy("day")
    )
    intervals = filter_not_null(
        purchase_days.withColumn("gap", col("day") - previous_day), "gap"
    )
    histogram = (
        intervals.groupBy("bar_code", "gap")
        .count()
        .withColumn("up_to_here", running_total("count", ["bar_code"], "gap"))
        .withColumn("gap_cnt", F.sum("count").over(Window.partitionBy("bar_code")))
    )
    return histogram.groupBy("bar_code", "gap_cnt").agg(
        *(
            expr(
                f"min(gap) FILTER (WHERE 100 * up_to_here >= {p} * gap_cnt) AS gap_p{p}"
            )
            for p in GAP_PERCENTILES
        )
    )


def user_barcode_rfm(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per buyer and own-brand barcode."""
    run = Run(spark, source, **options)
    return compute_buyer_barcode_rfm(run.sales(), run.run_day)


def barcode_repurchase_gap(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish repeat buyers' mean purchase interval and quantity for each own-brand barcode."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "barcode_repurchase_gap",
        lambda: compute_mean_purchase_intervals(run.sales(), run.run_day),
    )


def repurchase_gap_quantiles(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute the 25th, 50th and 90th percentiles of days between purchases for each barcode."""
    return compute_purchase_interval_percentiles(Run(spark, source, **options).sales())
