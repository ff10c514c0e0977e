"""Sales and distinct buyer counts at every level of the date and product hierarchies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, to_date, trunc

from tallyhouse.functions.codes import ALL, BRAND_GROUPS, UNKNOWN, decode, region_label
from tallyhouse.functions.measures import MONEY_TYPE, money_sum, safe_divide
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    is_on_or_after,
    month_label,
    to_month_number,
)
from tallyhouse.operators.joins import find_skew
from tallyhouse.operators.lines import filter_not_null, is_sale
from tallyhouse.operators.rollups import distinct_rollup, subtotal_cube
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

BRAND_COLUMNS = ["brand_type", "brand_id"]
PRODUCT_LEVELS = {
    "brand": BRAND_COLUMNS,
    "brand group": ["brand_type"],
    "all brands": [],
}
SEGMENT_COLUMNS = ["is_new", "user_region"]


def segment_sales(
    order_lines: DataFrame, members: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate known members' sales by user, seller, brand and ``day``, adding region and ``is_new``.

    A buyer is new through the day of their first payment, whether for a sale or for free goods.
    Order lines are pre-aggregated so that the joins do not shuffle individual lines.
    """
    order_lines = filter_not_null(order_lines, "user_id", "paid_at")
    first_payments = order_lines.groupBy("user_id").agg(
        F.min("paid_at").alias("first_paid_at")
    )
    regions = members.select("id_code", region_label().alias("user_region"))
    lines = filter_not_null(order_lines, "id_code").filter(
        is_sale() & is_on_or_after("created_at", start_date)
    )
    user_skew, member_skew = find_skew(lines, ["user_id"], ["id_code"])

    group_keys = ["user_id", "id_code", "seller", *BRAND_COLUMNS, "brand_name", "day"]
    sales = (
        lines.withColumns(
            {"seller": lines.grow_or_sup_id_code_bo, "day": to_date("created_at")}
        )
        .groupBy(*group_keys)
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn("row_hash", F.hash(*group_keys))
    )
    return (
        member_skew.lookup(user_skew.lookup(sales, first_payments), regions)
        .withColumn("is_new", expr("day <= to_date(first_paid_at)"))
        .drop("id_code", "first_paid_at", "row_hash")
    )


def count_buyers_and_sellers(
    order_lines: DataFrame, members: DataFrame, start_date: date = REPORT_START_DATE
) -> DataFrame:
    """Count distinct buyers and sellers by segment, period (day, month, year) and product level.

    Expects one snapshot each of ``order_goods`` and ``seller_topic``. ``gmv`` is additive, so it is
    only reported by day and brand. Unlike the daily and yearly shop totals, the monthly ones
    stay split by brand type: they are relabeled copies of the monthly brand group rows.
    """
    sales = segment_sales(order_lines, members, start_date)
    day = col("day")
    periods = {"year": trunc(day, "year"), "month": trunc(day, "month"), "day": day}
    id_columns = {"buyer_count": col("user_id"), "seller_count": col("seller")}
    # max() on strings forces a sort aggregate, so merge brand name variants only once the data is small.
    rollup_options = {"sums": ["gmv"], "details": ["brand_name"]}
    counts = (
        distinct_rollup(
            sales,
            SEGMENT_COLUMNS,
            "day",
            periods,
            PRODUCT_LEVELS,
            id_columns,
            **rollup_options,
        )
        .groupBy(*SEGMENT_COLUMNS, "period_kind", "period", "level", *BRAND_COLUMNS)
        .agg(
            F.max("brand_name").alias("brand_name"),
            money_sum("gmv").alias("gmv"),
            *(F.sum(name).alias(name) for name in id_columns),
        )
    )

    output_levels = expr("""
        CASE WHEN period_kind != 'month' OR level = 'brand' THEN array(level)
             WHEN level = 'brand group' THEN array(level, 'all brands') END
    """)
    name_by_level = {
        "brand": col("brand_name"),
        "brand group": decode(col("brand_type"), BRAND_GROUPS, "Other Brands"),
        "all brands": "(all brands)",
    }
    return (
        counts.withColumn("level", explode(output_levels))
        .withColumn("brand_name", decode(col("level"), name_by_level))
        .selectExpr(
            "period_kind AS date_dim_level",
            "level AS prod_dim_level",
            "string(period) AS date",
            f"if(level = 'brand', brand_id, {ALL}) AS brand_id",
            f"if(level = 'all brands' AND period_kind != 'month', {ALL}, brand_type) AS brand_type",
            "if(is_new, 'New User', 'Old User') AS is_new_buyer",
            "user_region",
            "brand_name",
            "if(period_kind = 'day' AND level = 'brand', gmv, NULL) AS gmv",
            *id_columns,
        )
    )


def build_trade_summary(
    sales: DataFrame, start_date: date = REPORT_START_DATE
) -> DataFrame:
    """Build the monthly sales cube over five dimensions (32 grouping sets); 0 means all, -1 unknown."""
    dimensions = {
        "brand_id": col("brand_id"),
        "goods_type": col("goods_type"),
        "level_by_order": col("level_by_order_new"),
        "order_platform": col("order_platform"),
        "is_new_buy": decode(col("is_first_order"), {"Y": 1}, 2),
    }
    lines = sales.filter(is_on_or_after("created_at", start_date)).withColumns(
        {"month": to_month_number("created_at")}
        | {name: coalesce(value, lit(UNKNOWN)) for name, value in dimensions.items()}
    )
    cube = subtotal_cube(
        lines,
        keys=["month"],
        totals=dict.fromkeys(dimensions, ALL),
        counts={"user_cnt": col("user_id"), "order_cnt": col("order_id")},
        sums={
            "gmv": col("gmv"),
            "refund_gmv": expr("if(is_buy_refund_same_month = 'Y', gmv, NULL)"),
            "quantity": col("count_coll"),
        },
    )
    return cube.withColumns(
        {
            "month": month_label(col("month")),
            "gmv": col("gmv").cast(MONEY_TYPE),
            "refund_gmv": col("refund_gmv").cast(MONEY_TYPE),
            "acs": safe_divide("gmv", "user_cnt"),
        }
    )


def order_rollup(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish distinct buyers and sellers by period, product level, region and new or returning buyer."""
    run = Run(spark, source, **options)

    def build_report() -> DataFrame:
        lines = run.snapshot("order_goods")
        members = run.snapshot("seller_topic")
        return count_buyers_and_sellers(
            lines, members, run.policy.start(REPORT_START_DATE)
        )

    return publish(run, "order_rollup", build_report)


def sales_cube(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rebuild the monthly trade summary with all its subtotals, partitioned by month."""
    run = Run(spark, source, **options)
    table = run.partitioned_table("sales_cube", "month")
    cube, missing = run.build(
        lambda: build_trade_summary(run.sales(), run.policy.start(REPORT_START_DATE))
    )
    if missing and table.exists():
        raise LookupError(f"the cube is kept as it is, for lack of {missing[0]}")
    table.overwrite(cube)
    return table.read()
