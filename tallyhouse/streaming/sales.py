"""Streaming sales aggregation over order lines, where each snapshot row is a new line version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, to_date, trunc

from tallyhouse.functions.measures import MONEY_TYPE, money_sum_or_zero, total
from tallyhouse.functions.periods import year_start
from tallyhouse.operators.lines import is_sale, exclude_brands
from tallyhouse.operators.series import running_total
from tallyhouse.plans.run import Run
from tallyhouse.streaming.runner import catch_up
from tallyhouse.streaming.upserts import VersionedSummary


def get_order_line_versions(order_goods: DataFrame) -> DataFrame:
    """Select the daily sales inputs. Unpaid versions are kept so they can supersede paid ones."""
    return order_goods.select(
        "order_goods_id",
        "dt",
        "order_id",
        "user_id",
        "brand_id",
        "gmv",
        "count_coll",
        is_sale().alias("is_sale"),
        to_date("created_at").alias("stat_date"),
        trunc(to_date("created_at"), "month").alias("month"),
    )


def aggregate_daily_brand_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate sales, orders and buyers by brand and day, including month-to-date GMV."""
    return (
        order_lines.filter("is_sale")
        .groupBy("brand_id", "stat_date", "month")
        .agg(
            money_sum_or_zero("gmv").alias("gmv"),
            total("count_coll").alias("quantity"),
            count_distinct("order_id").alias("order_cnt"),
            count_distinct("user_id").alias("buyer_cnt"),
        )
        .withColumn(
            "gmv_mtd",
            running_total("gmv", ["brand_id", "month"], "stat_date").cast(MONEY_TYPE),
        )
    )


def stream_daily_brand_sales(
    spark: SparkSession, source: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Incrementally update daily brand sales from new, paid and corrected order lines.

    The table retains all years so the stream survives year rollover; only this year is returned.
    """
    run = Run(spark, source, **options)
    order_lines = get_order_line_versions(
        run.warehouse.stream("order_goods", files_per_batch)
    )
    excluded_brands = run.policy.brands_outside_totals
    sales = VersionedSummary(
        index=run.partitioned_table("order_line_ids", "id_range"),
        versions=run.partitioned_table("order_line_versions", "month"),
        summary=run.partitioned_table("daily_brand_sales", "month"),
        key="order_goods_id",
        summarise=lambda df: aggregate_daily_brand_sales(
            exclude_brands(df, excluded_brands)
        ),
    )
    sales.open(like=order_lines)
    catch_up(run, "order_line_versions", order_lines, sales.absorb)
    return (
        sales.summary.read()
        .filter(col("month") >= year_start(run.yesterday))
        .drop("month")
    )
