"""Repurchase and reactivation of a brand's buyers (``user_id``) over 1- to 12-month horizons.

All three reports first aggregate to one row per buyer, brand and purchase month, then apply window
functions to that smaller dataset to avoid a self-join on order lines.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
)

from tallyhouse.functions.codes import ALL, is_own_brand
from tallyhouse.functions.measures import money_sum_or_zero, safe_divide, total
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    is_on_or_after,
    month_label,
    month_number,
    to_month_number,
)
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import explode_variants, add_total_rows
from tallyhouse.operators.series import explode_periods
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

# Column prefixes and labels by horizon in months. Label spelling matches the dashboards.
HORIZON_PREFIXES = {1: "m", 3: "q", 6: "hy", 12: "y"}
HORIZON_LABELS = {1: "monthly", 3: "quaterly", 6: "half-yearly", 12: "yearly"}


def get_purchase_months(sales: DataFrame) -> DataFrame:
    """Return the lowest level and ``next_month`` for each buyer, brand and purchase month."""
    return (
        filter_not_null(sales, "user_id", "brand_id")
        .groupBy("user_id", "brand_id", to_month_number("created_at").alias("month"))
        .agg(F.min("level_by_order_new").alias("level_by_order"))
        .withColumn("next_month", lead("month").over(_purchase_history_window()))
    )


def compute_repurchase_rates(sales: DataFrame) -> DataFrame:
    """Compute repurchase rates for each horizon by month, own brand and level (0 for all)."""
    buyer_months = get_purchase_months(sales.filter(is_own_brand()))
    months_to_repurchase = col("next_month") - col("month")
    counts = (
        add_total_rows(buyer_months, "level_by_order", ALL)
        .groupBy(col("month").alias("date"), "brand_id", "level_by_order")
        .agg(
            count("*").alias("user_cnt"),
            *(
                count_if(months_to_repurchase <= months).alias(f"{prefix}_rep_user_cnt")
                for months, prefix in HORIZON_PREFIXES.items()
            ),
        )
    )
    rates = {
        f"{prefix}_rep_rate": safe_divide(f"{prefix}_rep_user_cnt", "user_cnt")
        for prefix in HORIZON_PREFIXES.values()
    }
    return counts.withColumns({"date": month_label(col("date")), **rates})


def compute_repurchase_by_horizon(
    sales: DataFrame, start_month: date = REPORT_START_DATE
) -> DataFrame:
    """Aggregate same-brand repurchases in subsequent months by month, brand and horizon."""
    buyer_months = (
        filter_not_null(sales, "user_id", "brand_id")
        .filter(is_on_or_after("created_at", start_month))
        .groupBy("user_id", "brand_id", to_month_number("created_at").alias("month"))
        .agg(count_distinct("order_id").alias("orders"), F.sum("gmv").alias("gmv"))
    )
    lookahead_totals = {
        f"{metric}_{months}": F.sum(metric).over(
            _purchase_history_window().rangeBetween(1, months)
        )
        for months in HORIZON_LABELS
        for metric in ("orders", "gmv")
    }
    horizons = (
        {
            "rp_type": label,
            "orders": col(f"orders_{months}"),
            "gmv": col(f"gmv_{months}"),
        }
        for months, label in HORIZON_LABELS.items()
    )
    return (
        buyer_months.withColumns(lookahead_totals)
        .select("month", "brand_id", explode_variants(*horizons))
        .groupBy("month", "rp_type", "brand_id")
        .agg(
            count("*").alias("payment_user_count"),
            count("orders").alias("rp_user_count"),
            total("orders").alias("rp_order_count"),
            money_sum_or_zero("gmv").alias("rp_gmv"),
        )
        .select(
            month_label(col("month")).alias("month_code"),
            "rp_type",
            "brand_id",
            "payment_user_count",
            "rp_user_count",
            safe_divide("rp_user_count", "payment_user_count").alias("rp_rate"),
            "rp_order_count",
            safe_divide("rp_order_count", "rp_user_count").alias("rp_order_per"),
            "rp_gmv",
            safe_divide("rp_gmv", "rp_user_count").alias("rp_gmv_per"),
        )
    )


def compute_buyer_reactivation(
    sales: DataFrame, end_month: date, start_month: date = REPORT_START_DATE
) -> DataFrame:
    """Count lapsed and reactivated buyers by month, own brand, last level and ``cycle``.

    A buyer has lapsed if they have not bought the brand in the previous ``cycle`` months. The
    ``_all`` metrics count a purchase of any own brand as a reactivation.
    """
    # The collected set stays small: at most one element per calendar month.
    active_months = collect_set("month").over(Window.partitionBy("user_id"))
    report_month = explode_periods(
        greatest(col("month") + 2, lit(month_number(start_month))),
        least("next_month", lit(month_number(end_month))),
    )
    months_inactive = col("date") - col("month") - 1
    lapsed_counts = (
        get_purchase_months(sales.filter(is_own_brand()))
        .withColumn("active_months", active_months)
        .withColumn("date", report_month)
        .groupBy(
            "date", "level_by_order", "brand_id", months_inactive.alias("months_away")
        )
        .agg(
            count("*").alias("lapsed"),
            count_if(col("date") == col("next_month")).alias("back"),
            count_if(array_contains("active_months", col("date"))).alias("back_at_all"),
        )
    )
    lapsed = F.sum("lapsed")
    reactivated = F.sum("back")
    reactivated_any_brand = F.sum("back_at_all")
    return (
        lapsed_counts.withColumn("cycle", explode(lit(list(HORIZON_LABELS))))
        .filter("months_away >= cycle")
        .groupBy("date", "level_by_order", "brand_id", "cycle")
        .agg(
            lapsed.alias("user_pool"),
            reactivated.alias("ret_user_cnt"),
            safe_divide(reactivated, lapsed).alias("ret_rate"),
            reactivated_any_brand.alias("ret_user_cnt_all"),
            safe_divide(reactivated_any_brand, lapsed).alias("ret_rate_all"),
        )
        .withColumn("date", month_label(col("date")))
    )


def brand_repurchase_rates(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish 1-, 3-, 6- and 12-month own-brand repurchase rates by member level."""
    run = Run(spark, source, **options)
    return publish(
        run, "brand_repurchase_rates", lambda: compute_repurchase_rates(run.sales())
    )


def brand_repurchase_windows(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish repeat orders and GMV from each brand's monthly buyers, for horizons up to a year."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "brand_repurchase_windows",
        lambda: compute_repurchase_by_horizon(run.sales(), start_month),
    )


def brand_return(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish reactivated buyer counts for each own brand, by inactivity period and level."""
    run = Run(spark, source, **options)
    start_month = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "brand_return",
        lambda: compute_buyer_reactivation(run.sales(), run.yesterday, start_month),
    )


def _purchase_history_window() -> WindowSpec:
    return Window.partitionBy("user_id", "brand_id").orderBy("month")
