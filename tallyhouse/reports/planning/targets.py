"""Sales and recruitment targets and their attainment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.functions.codes import is_own_brand, parse_integer
from tallyhouse.functions.measures import (
    MONEY_TYPE,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tallyhouse.functions.periods import (
    month_label,
    to_month_number,
    is_in_date_range,
    year_start,
)
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.rollups import explode_variants, union_all
from tallyhouse.operators.series import running_total
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run
from tallyhouse.reports.sellers.membership import count_new_members_by_level

TARGETS_START_DATE = date(2021, 1, 1)

# Maps each member level to its recruitment target column.
LEVEL_TARGET_COLUMNS = {
    2: "primary_person",
    3: "vvip_person",
    4: "middle_person",
    5: "high_person",
}


def get_brand_targets(plan_figures: DataFrame) -> DataFrame:
    """Return monthly brand sales targets as entered; unparseable brand IDs become null."""
    return filter_by_source(plan_figures, "brand_target").select(
        col("plan_month").alias("month"),
        parse_integer(col("brand_id")).alias("brand_id"),
        "brand_name",
        "target_gmv",
    )


def get_member_targets(plan_figures: DataFrame) -> DataFrame:
    """Return monthly recruitment targets as entered, with columns named after levels 5 to 2."""
    return filter_by_source(plan_figures, "member_target").selectExpr(
        "plan_month AS date",
        "high_person AS hk_target",
        "middle_person AS svip_target",
        "vvip_person AS vvip_target",
        "primary_person AS vip_target",
    )


def compare_sales_to_targets(
    sales: DataFrame, plan_figures: DataFrame, end_date: date
) -> DataFrame:
    """Compare monthly and year-to-date sales with targets for each brand that has either.

    Duplicate targets for a brand and month are resolved by taking the maximum.
    """
    months = [f"{end_date.year}-{month:02d}" for month in range(1, end_date.month + 1)]
    actuals = (
        sales.filter(
            is_own_brand()
            & is_in_date_range("created_at", year_start(end_date), end_date)
        )
        .groupBy("brand_id", to_month_number("created_at").alias("month"))
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn("month", month_label(col("month")))
    )
    targets = get_brand_targets(plan_figures).filter(col("month").isin(months))
    # Explode each row across all months so that brands also get rows for months with no data.
    exploded = (
        filter_not_null(union_all(actuals, targets), "brand_id")
        .withColumnRenamed("month", "own_month")
        .withColumn("month", explode(lit(months)))
    )
    is_same_month = col("own_month") == col("month")
    ytd_totals = {
        f"{prefix}_ytd": running_total(
            zero_if_null(f"{prefix}_gmv"), ["brand_id"], "month"
        ).cast(MONEY_TYPE)
        for prefix in ("actual", "target")
    }
    return (
        exploded.groupBy("brand_id", "month")
        .agg(
            money_sum_or_zero(when(is_same_month, col("gmv"))).alias("actual_gmv"),
            F.max(when(is_same_month, col("target_gmv")))
            .cast(MONEY_TYPE)
            .alias("target_gmv"),
        )
        .withColumns(ytd_totals)
        .withColumn("attainment", safe_divide("actual_gmv", "target_gmv"))
        .withColumn("attainment_ytd", safe_divide("actual_ytd", "target_ytd"))
    )


def compare_recruitment_to_targets(
    applications: DataFrame, plan_figures: DataFrame, end_month: date
) -> DataFrame:
    """Compare new member counts with targets by level and planned month, through ``end_month``."""
    level_targets = (
        {"level": level, "wanted": col(column)}
        for level, column in LEVEL_TARGET_COLUMNS.items()
    )
    targets = (
        filter_by_source(plan_figures, "member_target")
        .filter(col("plan_month") <= f"{end_month:%Y-%m}")
        .select(col("plan_month").alias("month"), explode_variants(*level_targets))
        .groupBy("month", "level")
        .agg(F.max("wanted").alias("target_cnt"))
    )
    new_members = count_new_members_by_level(applications).withColumn(
        "month", month_label(col("month"))
    )
    return (
        targets.join(new_members, ["month", "level"], "left")
        .select(*targets.columns, zero_if_null("entered").alias("new_member_cnt"))
        .withColumn("attainment", safe_divide("new_member_cnt", "target_cnt"))
    )


def brand_month_target(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish monthly brand sales targets from 2021 onward."""
    run = Run(spark, source, **options)
    is_in_range = col("start_time") >= f"{run.policy.start(TARGETS_START_DATE):%Y-%m}"
    return publish(
        run,
        "brand_month_target",
        lambda: get_brand_targets(run.read("plan_figures").filter(is_in_range)),
    )


def platform_recruit_target(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish the monthly recruitment targets for each member level."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "platform_recruit_target",
        lambda: get_member_targets(run.read("plan_figures")),
    )


def target_attainment(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compare own-brand sales with targets, by month and year to date."""
    run = Run(spark, source, **options)
    return compare_sales_to_targets(
        run.sales(), run.read("plan_figures"), run.yesterday
    )


def recruit_attainment(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compare the number of members new to each level with the monthly recruitment targets."""
    run = Run(spark, source, **options)
    return compare_recruitment_to_targets(
        run.snapshot("level_applications"), run.read("plan_figures"), run.yesterday
    )
