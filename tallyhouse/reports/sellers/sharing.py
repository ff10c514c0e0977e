"""Sales attributed to links shared by members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.functions.codes import OWN_BRAND_DESCRIPTION
from tallyhouse.functions.measures import money_sum_or_zero, safe_divide
from tallyhouse.functions.periods import month_label, to_month_number
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import merge_summaries
from tallyhouse.operators.series import running_total
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run


def compute_monthly_sharer_metrics(sales: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate shared-link sharers, buyers, sales and commission by month, brand and goods type.

    ``total_sharer`` is the cumulative distinct sharer count per brand and goods type. Brands
    marked as third-party in the ``brands`` snapshot are excluded; brands missing from it are kept.
    """
    group_keys = ["brand_id", "goods_type"]
    shared_sales = filter_not_null(
        sales, "share_income", "grow_or_sup_id_code_bo", "brand_id"
    ).withColumns(
        {
            "sharer": col("grow_or_sup_id_code_bo"),
            "month": to_month_number("created_at"),
        }
    )
    monthly_activity = shared_sales.groupBy(*group_keys, "month").agg(
        count_distinct("sharer").alias("active_sharer"),
        count_distinct("user_id").alias("success_shared"),
        count_distinct("order_id").alias("success_shared_ords"),
        money_sum_or_zero("gmv").alias("success_shared_gmv"),
        money_sum_or_zero("share_income").alias("sharer_income"),
    )
    new_sharers = (
        shared_sales.groupBy(*group_keys, "sharer")
        .agg(F.min("month").alias("month"))
        .groupBy(*group_keys, "month")
        .agg(count("*").alias("beginners"))
    )
    third_party_brands = brands.filter(col("brand_type_desc") != OWN_BRAND_DESCRIPTION)
    return (
        merge_summaries([*group_keys, "month"], monthly_activity, new_sharers)
        .join(third_party_brands, "brand_id", "left_anti")
        .withColumn("total_sharer", running_total("beginners", group_keys, "month"))
        .select(
            month_label(col("month")).alias("month"),
            "brand_id",
            col("goods_type").alias("sale_goods_type"),
            "total_sharer",
            "active_sharer",
            "success_shared",
            "success_shared_gmv",
            "success_shared_ords",
            safe_divide("active_sharer", "total_sharer").alias("active_sharer_ratio"),
            safe_divide("success_shared", "active_sharer").alias("avg_success_shared"),
            "sharer_income",
            safe_divide("sharer_income", "active_sharer").alias("sharer_avg_income"),
        )
    )


def brand_sharer(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly sharer counts, shared-link sales and commission for each brand."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "brand_sharer",
        lambda: compute_monthly_sharer_metrics(run.sales(), run.snapshot("brand_dim")),
    )
