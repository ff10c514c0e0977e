"""Campaign sales and lift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, expr, floor, least, when

from tallyhouse.functions.measures import (
    positive_or_null,
    money_sum_or_zero,
    safe_divide,
)
from tallyhouse.functions.periods import to_day_number, start_of_day
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.rollups import union_all
from tallyhouse.operators.series import explode_periods
from tallyhouse.plans.run import Run

DAYS_PER_BUCKET = 3


def compute_campaign_lift(
    sales: DataFrame, activities: DataFrame, run_day: date
) -> DataFrame:
    """Compare each started campaign's sales to date with an equal-length pre-campaign baseline.

    A campaign with a null brand matches all order lines. Campaigns are exploded into the multi-day
    time buckets they overlap, which turns the range join into an equi-join on brand and bucket.
    """
    campaigns = (
        activities.withColumn("end_time", least("end_time", start_of_day(run_day)))
        .filter("start_time < end_time")
        .selectExpr(
            "activity_id",
            "brand_id",
            "start_time - (end_time - start_time) AS baseline_start",
            "start_time",
            "end_time",
        )
    )
    campaign_buckets = campaigns.withColumn(
        "slot",
        explode_periods(_time_bucket("baseline_start"), _time_bucket("end_time")),
    )
    order_lines = sales.withColumn(
        "brand_id",
        explode(expr("if(brand_id IS NULL, array(NULL), array(brand_id, NULL))")),
    )
    matched_lines = join_dimension(
        order_lines.withColumn("slot", _time_bucket("created_at")),
        campaign_buckets,
        ["brand_id", "slot"],
        "order_goods_id",
    ).filter("created_at >= baseline_start AND created_at < end_time")

    is_in_campaign = col("created_at") >= col("start_time")
    return (
        union_all(matched_lines, campaigns.select("activity_id"))
        .groupBy("activity_id")
        .agg(
            money_sum_or_zero(when(is_in_campaign, col("gmv"))).alias("gmv"),
            count_distinct(when(is_in_campaign, col("order_id"))).alias("order_cnt"),
            count_distinct(when(is_in_campaign, col("user_id"))).alias("buyer_cnt"),
            money_sum_or_zero(when(~is_in_campaign, col("gmv"))).alias("baseline_gmv"),
        )
        .withColumn("lift", safe_divide("gmv", positive_or_null("baseline_gmv")))
    )


def promotion_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compare sales during each campaign with its pre-campaign baseline."""
    run = Run(spark, source, **options)
    return compute_campaign_lift(run.sales(), run.read("promo_activities"), run.run_day)


def _time_bucket(timestamp_col: str) -> Column:
    return floor(to_day_number(timestamp_col) / DAYS_PER_BUCKET)
