"""Browse-to-payment funnel reports, built from raw events or pre-aggregated summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, when

from tallyhouse.functions.codes import (
    ALL,
    ALL_LEVELS,
    OWN_BRAND_DESCRIPTION,
    UNKNOWN,
    decode,
    parse_integer,
)
from tallyhouse.functions.periods import REPORT_START_DATE
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.rollups import subtotal_cube
from tallyhouse.operators.snapshots import read_since
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

# Maps each funnel column to the event type it counts.
PURCHASE_STEPS = {
    "addcart_user_cnt": "AddCart",
    "addbuy_user_cnt": "AddBuy",
    "buynow_user_cnt": "BuyNow",
    "pay_suc_cnt": "PaySuc",
}
FUNNEL_STEPS = {"goods_uv": "Browse", **PURCHASE_STEPS}

# Dashboard login type codes: 0 = all, 1 = new, 2 = returning members.
LOGIN_CODES = {"all": "0", "0": "2"}


def build_funnel_summary(
    events: DataFrame, start_date: date = REPORT_START_DATE
) -> DataFrame:
    """Count members per step and ingestion month for all 16 grouping sets of four dimensions."""
    brand_id = parse_integer(col("brand_id"))
    visits = filter_not_null(
        filter_by_source(read_since(events, start_date), "goods"), "user_id"
    ).withColumns(
        {
            "month": substring("dt", 1, len("yyyy-MM")),
            "brand_id": when(brand_id > 0, brand_id).otherwise(UNKNOWN),
            "platform": coalesce("platform", lit("unknown")),
            "login_type": coalesce("login_type", lit("unknown")),
            "level": coalesce("member_level", lit(UNKNOWN)),
        }
    )
    user_id = col("user_id")
    users_by_step = {
        step: when(col("event_type") == event_type, user_id)
        for step, event_type in FUNNEL_STEPS.items()
    }
    return subtotal_cube(
        visits,
        keys=["month"],
        totals={
            "brand_id": ALL,
            "platform": "all",
            "login_type": "all",
            "level": ALL_LEVELS,
        },
        counts={"user_cnt": user_id, **users_by_step},
    )


def get_shop_funnel_by_level(visit_stats: DataFrame) -> DataFrame:
    """Return the shop funnel by member level. Total rows map to level 0, which guests also use."""
    return filter_by_source(visit_stats, "platform_level").select(
        col("dt").alias("date"),
        "platform",
        _level_code().cast("string").alias("level"),
        col("user_cnt").alias("uv"),
        *FUNNEL_STEPS,
    )


def get_shop_funnel_by_login(visit_stats: DataFrame) -> DataFrame:
    """Return the shop funnel for new, returning and all members."""
    return filter_by_source(visit_stats, "platform_login").select(
        col("dt").alias("date"),
        "platform",
        _login_code().alias("is_new"),
        col("user_cnt").alias("user_visit_cnt"),
        col("goods_uv").alias("goods_user_visit_uv"),
        *PURCHASE_STEPS,
    )


def get_own_brand_funnel(
    visit_stats: DataFrame, brands: DataFrame, join_key: str
) -> DataFrame:
    """Return own-brand funnel rows, matched to ``brands`` on ``brand_name`` or ``brand_id``."""
    own_brands = brands.filter(col("brand_type_desc") == OWN_BRAND_DESCRIPTION).select(
        join_key
    )
    brand_stats = filter_by_source(visit_stats, "brand")
    return join_dimension(
        brand_stats,
        filter_not_null(own_brands, join_key),
        [join_key],
        "dt",
        "left_semi",
    ).select(
        col("dt").alias("date"),
        col("platform").alias("platform_type"),
        _login_code().alias("is_new"),
        _level_code().alias("level"),
        "brand_id",
        "user_cnt",
        *FUNNEL_STEPS,
    )


def aggregate_own_brand_funnel(visit_stats: DataFrame, brands: DataFrame) -> DataFrame:
    """Sum the own-brand funnel to one row per key, which adds guest counts to the total level."""
    return (
        get_own_brand_funnel(visit_stats, brands, "brand_id")
        .groupBy("date", "platform_type", "is_new", "level", "brand_id")
        .agg(*(F.sum(step).alias(step) for step in FUNNEL_STEPS))
        .withColumnRenamed("goods_uv", "uv")
    )


def visit_funnel_cube(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rebuild the monthly visitor funnel cube, partitioned by month."""
    run = Run(spark, source, **options)
    table = run.partitioned_table("visit_funnel_cube", "month")
    table.overwrite(
        build_funnel_summary(
            run.read("track_events"), run.policy.start(REPORT_START_DATE)
        )
    )
    return table.read()


def platform_traffic_by_level(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish the shop's visitor funnel by platform and member level."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "platform_traffic_by_level",
        lambda: get_shop_funnel_by_level(run.read("visit_stats")),
    )


def platform_visit_by_login(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish the shop's visitor funnel by platform for new, returning and all members."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "platform_visit_by_login",
        lambda: get_shop_funnel_by_login(run.read("visit_stats")),
    )


def brand_visit_funnel(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish own-brand funnel rows, matched on brand name."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "brand_visit_funnel",
        lambda: get_own_brand_funnel(
            run.read("visit_stats"), run.snapshot("brand_dim"), "brand_name"
        ),
    )


def brand_visit_funnel_agg(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish the aggregated own-brand funnel, matched on brand ID."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "brand_visit_funnel_agg",
        lambda: aggregate_own_brand_funnel(
            run.read("visit_stats"), run.snapshot("brand_dim")
        ),
    )


def _level_code() -> Column:
    return decode(col("member_level"), {ALL_LEVELS: ALL}, col("member_level"))


def _login_code() -> Column:
    return decode(col("login_type"), LOGIN_CODES, col("login_type"))
