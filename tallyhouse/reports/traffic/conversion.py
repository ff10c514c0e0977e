"""Browse-to-purchase conversion by brand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from tallyhouse.functions.codes import parse_integer
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    to_day_number,
    month_label,
    to_month_number,
    is_in_date_range,
)
from tallyhouse.operators.joins import find_skew, with_row_hash
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.rollups import explode_variants
from tallyhouse.plans.run import Run

CONVERSION_WINDOW_DAYS = 7


def get_brand_visits(events: DataFrame) -> DataFrame:
    """Return goods page views with ``brand_id`` parsed as an integer, dropping unparsable rows."""
    page_views = filter_by_source(events, "goods").filter("event_type = 'Browse'")
    return filter_not_null(
        page_views.withColumn("brand_id", parse_integer(col("brand_id"))), "brand_id"
    )


def flag_conversions(
    visits: DataFrame, sales: DataFrame, window_days: int = CONVERSION_WINDOW_DAYS
) -> DataFrame:
    """Add ``converted``, true if the user bought the brand 0 to ``window_days`` days after a visit.

    Time is split into buckets of ``window_days``. A visit converts if the last purchase in its
    bucket is at or after it, or the first purchase in the next bucket is within the conversion
    window. Each visit therefore joins to at most one row, avoiding fan-out for frequent buyers.
    """
    join_keys = ["user_id", "brand_id", "slot"]
    bucket = floor(to_day_number("created_at") / window_days)
    purchase_time = col("created_at")
    bucket_variants = explode_variants(
        {"slot": bucket, "last_here": purchase_time, "first_after": None},
        {"slot": bucket - 1, "last_here": None, "first_after": purchase_time},
    )
    purchases = (
        filter_not_null(sales, "user_id", "brand_id")
        .select("user_id", "brand_id", bucket_variants)
        .groupBy(*join_keys)
        .agg(
            F.max("last_here").alias("last_here"),
            F.min("first_after").alias("first_after"),
        )
    )
    visits = filter_not_null(visits, "user_id").withColumn(
        "slot", floor(to_day_number("event_time") / window_days)
    )
    (bucket_skew,) = find_skew(visits, join_keys)
    visit_time = col("event_time")
    window_end = visit_time + timedelta(window_days)
    is_converted = (col("last_here") >= visit_time) | (col("first_after") <= window_end)
    return (
        bucket_skew.lookup(with_row_hash(visits, "event_id"), purchases, "left")
        .withColumn("converted", is_converted.eqNullSafe(True))
        .drop("row_hash", "slot", "last_here", "first_after")
    )


def compute_monthly_conversion(
    events: DataFrame,
    sales: DataFrame,
    end_date: date,
    start_date: date = REPORT_START_DATE,
) -> DataFrame:
    """Count total and converted visits and visitors by visit month and brand."""
    visits = get_brand_visits(events).filter(
        is_in_date_range("event_time", start_date, end_date)
    )
    return (
        flag_conversions(visits, sales)
        .groupBy(to_month_number("event_time").alias("month"), "brand_id")
        .agg(
            expr("count(DISTINCT event_id) AS visit_cnt"),
            expr(
                "count(DISTINCT event_id) FILTER (WHERE converted) AS converted_visit_cnt"
            ),
            expr("count(DISTINCT user_id) AS uv"),
            expr("count(DISTINCT user_id) FILTER (WHERE converted) AS converted_uv"),
        )
        .withColumns(
            {
                "month": month_label(col("month")),
                "conversion_rate": safe_divide("converted_uv", "uv"),
            }
        )
    )


def browse_to_purchase(spark: SparkSession, source: str, **options) -> DataFrame:
    """Count each brand's monthly visitors who buy it within seven days of a visit."""
    run = Run(spark, source, **options)
    start_date = run.policy.start(REPORT_START_DATE)
    return compute_monthly_conversion(
        run.read("track_events"), run.sales(), run.yesterday, start_date
    )
