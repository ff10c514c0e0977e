"""Own-brand scorecard for the last completed quarter, built from the quarter-end snapshot."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from tallyhouse.functions.codes import is_own_brand
from tallyhouse.functions.measures import (
    MONEY_TYPE,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tallyhouse.functions.periods import (
    ONE_DAY,
    is_on_or_after,
    month_number,
    month_start,
    is_in_date_range,
)
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.snapshots import snapshot
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.policy import Policy
from tallyhouse.plans.run import Run
from tallyhouse.reports.planning.forecasts import get_nearest_forecast
from tallyhouse.reports.repurchase.loyalty import get_purchase_months
from tallyhouse.reports.traffic.conversion import get_brand_visits

MONTHS_PER_QUARTER = 3


@dataclass(frozen=True)
class Quarter:
    """A calendar quarter."""

    first_day: date

    @classmethod
    def before(cls, day: date) -> "Quarter":
        """Return the last quarter that ended before ``day``."""
        months_into_quarter = (day.month - 1) % MONTHS_PER_QUARTER
        return cls(month_start(day, -months_into_quarter - MONTHS_PER_QUARTER))

    @property
    def last_day(self) -> date:
        """The quarter's last day."""
        return month_start(self.first_day, MONTHS_PER_QUARTER) - ONE_DAY

    def holds(self, column: str) -> Column:
        """Return whether a timestamp column falls within the quarter."""
        return is_in_date_range(column, self.first_day, self.last_day)


def get_barcode_launches(sales: DataFrame, quarter: Quarter) -> DataFrame:
    """Return own-brand barcodes sold in the quarter, with brand, first-ever sale time and quarterly GMV."""
    in_quarter = quarter.holds("created_at")
    return (
        sales.filter(is_own_brand())
        .groupBy("bar_code")
        .agg(
            F.max(when(in_quarter, col("brand_id"))).alias("brand_id"),
            when(col("bar_code").isNotNull(), F.min("created_at")).alias("gtm_date"),
            money_sum(when(in_quarter, col("gmv"))).alias("gmv"),
            bool_or(in_quarter).alias("sold"),
        )
        .filter("sold")
        .drop("sold")
        .withColumn(
            "is_new_product",
            is_on_or_after("gtm_date", quarter.first_day).eqNullSafe(True),
        )
    )


def summarize_product_range(
    sales: DataFrame, quarter: Quarter, policy: Policy = Policy()
) -> DataFrame:
    """Count each own brand's barcodes: total, newly launched and by GMV band. Empty categories are null."""
    gmv = col("gmv")
    is_new = col("is_new_product")
    bands_descending = sorted(policy.size_bands.items(), key=lambda band: -band[1])
    band = coalesce(*(when(gmv >= min_gmv, name) for name, min_gmv in bands_descending))
    categories = {
        "sku_npd": is_new,
        "sku_npd_10m": is_new & (gmv > policy.launch_hit_gmv),
    }
    categories |= {name: band == name for name in policy.size_bands}
    return (
        filter_not_null(get_barcode_launches(sales, quarter), "bar_code")
        .groupBy("brand_id")
        .agg(
            count("*").alias("sku_all"),
            *(
                F.sum(when(condition, 1)).alias(name)
                for name, condition in categories.items()
            ),
        )
    )


def compute_brand_buyer_metrics(sales: DataFrame, quarter: Quarter) -> DataFrame:
    """Compute each own brand's GMV, buyers, first-order buyers and GMV per buyer (``acs``)."""
    first_order_buyer = when(col("is_first_order") == "Y", col("user_id"))
    return (
        sales.filter(is_own_brand() & quarter.holds("created_at"))
        .groupBy("brand_id", "user_id")
        .agg(F.sum("gmv").alias("gmv"), F.max(first_order_buyer).alias("new_user_id"))
        .groupBy("brand_id")
        .agg(
            money_sum("gmv").alias("gmv"),
            count("user_id").alias("buyer_count"),
            count("new_user_id").alias("buyer_count_new"),
        )
        .withColumn(
            "acs", F.round(try_divide("gmv", "buyer_count"), 2).cast(MONEY_TYPE)
        )
    )


def count_brand_visitors(events: DataFrame, quarter: Quarter) -> DataFrame:
    """Count distinct members (``uv``) viewing each brand's product pages in the quarter, by ingestion date."""
    quarter_events = events.filter(
        col("dt").between(str(quarter.first_day), str(quarter.last_day))
    )
    return (
        get_brand_visits(quarter_events)
        .groupBy("brand_id")
        .agg(count_distinct("user_id").alias("uv"))
    )


def get_quarter_end_penetration(
    penetration_stats: DataFrame, quarter: Quarter
) -> DataFrame:
    """Return each brand's penetration across all members on the quarter's last day."""
    return (
        snapshot(filter_by_source(penetration_stats, "brand"), quarter.last_day)
        .filter("pene_type = 0")
        .groupBy("brand_id")
        .agg(F.max("pene_rate").alias("penetration"))
    )


def compute_matured_repurchase_rate(sales: DataFrame, quarter: Quarter) -> DataFrame:
    """Average each own brand's three-month repurchase rate over the previous quarter's monthly cohorts.

    These are the latest cohorts with a complete three-month observation window.
    """
    previous_quarter = Quarter.before(quarter.first_day)
    has_repurchased = col("next_month") - col("month") <= MONTHS_PER_QUARTER
    return (
        get_purchase_months(
            sales.filter(
                is_own_brand()
                & is_on_or_after("created_at", previous_quarter.first_day)
            )
        )
        .filter(col("month") < month_number(quarter.first_day))
        .groupBy("brand_id", "month")
        .agg(safe_divide(count_if(has_repurchased), count("*")).alias("rate"))
        .groupBy("brand_id")
        .agg(avg("rate").alias("repurchase"))
    )


def build_scorecard(
    sales: DataFrame,
    events: DataFrame,
    penetration_stats: DataFrame,
    plan_figures: DataFrame,
    quarter: Quarter,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return one row per own brand with sales in the quarter; missing metrics are null."""
    metric_dfs = [
        compute_brand_buyer_metrics(sales, quarter),
        summarize_product_range(sales, quarter, policy),
        compute_matured_repurchase_rate(sales, quarter),
        count_brand_visitors(events, quarter),
        get_quarter_end_penetration(penetration_stats, quarter),
        get_nearest_forecast(plan_figures, quarter.first_day, quarter.last_day),
    ]
    return reduce(lambda acc, df: acc.join(df, "brand_id", "left"), metric_dfs).select(
        "brand_id",
        zero_if_null("sku_all").alias("sku_all"),
        "acs",
        "uv",
        "gmv_forecast",
        "gmv",
        "penetration",
        "repurchase",
        "buyer_count",
        "buyer_count_new",
        safe_divide("buyer_count", "uv").alias("conversion_rate"),
        "sku_npd",
        "sku_npd_10m",
        *policy.size_bands,
    )


def brand_scorecard(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish each own brand's sales, audience, forecast and product range for the last quarter."""
    run = Run(spark, source, **options)
    quarter = Quarter.before(run.run_day)

    def build_report() -> DataFrame:
        return build_scorecard(
            run.sales(quarter.last_day),
            run.read("track_events"),
            run.read("penetration_stats"),
            run.read("plan_figures"),
            quarter,
            run.policy,
        )

    return publish(run, f"brand_scorecard_{quarter.last_day:%Y_%m}", build_report)


def barcode_launch_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """List the launch time and last quarter's sales for each own-brand barcode in the scorecard."""
    run = Run(spark, source, **options)
    quarter = Quarter.before(run.run_day)
    return get_barcode_launches(run.sales(quarter.last_day), quarter)
