"""Penetration: the share of the shop's members or buyers that a brand or barcode has reached."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    last_day,
    lead,
    least,
    when,
)

from tallyhouse.functions.codes import ALL, has_barcode
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.periods import (
    day_number,
    to_day_number,
    month_number_to_date,
    to_month_number,
)
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.rollups import explode_variants, union_all, add_total_rows
from tallyhouse.operators.series import explode_periods, fill_gaps, running_total
from tallyhouse.operators.snapshots import (
    filter_latest_in_month,
    filter_month_ends,
    read_since,
)
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

PENETRATION_START_DATE = date(2019, 1, 1)
RECENT_DAYS = 30


def get_month_end_barcode_penetration(penetration_stats: DataFrame) -> DataFrame:
    """Return deduplicated month-end rows for barcodes with a positive penetration rate."""
    return (
        filter_month_ends(filter_by_source(penetration_stats, "sku"))
        .filter(has_barcode() & (col("pene_rate") > 0))
        .selectExpr(
            "dt AS date",
            "bar_code",
            "pene_type AS level",
            "user_count AS total_user_cnt",
            "payment_user_count AS user_reach",
            "pene_rate",
        )
        .distinct()
    )


def get_latest_monthly_brand_penetration(
    penetration_stats: DataFrame, start_date: date = PENETRATION_START_DATE
) -> DataFrame:
    """Return the brand rows for the latest day in each month that has data for any brand."""
    return filter_latest_in_month(
        read_since(filter_by_source(penetration_stats, "brand"), start_date)
    ).selectExpr(
        "left(dt, 7) AS date",
        "brand_id",
        "pene_type AS level",
        "user_count",
        "payment_user_count",
        "pene_rate",
    )


def compute_member_penetration(sales: DataFrame, seller_topic: DataFrame) -> DataFrame:
    """Compute the month-end share of each level's members (0 for all) who have bought each brand.

    The output uses the columns of ``penetration_stats``. Brand and level pairs with no buyers are
    omitted. First purchases are joined to each member's intervals at one level, not to each month.
    Each match emits +1 at its start and -1 at its end, and running sums give the monthly counts.
    """
    members = filter_month_ends(seller_topic).select(
        "id_code",
        to_month_number("dt").alias("month"),
        col("member_level").alias("pene_type"),
    )
    # Gaps and islands: month minus row number is constant across consecutive months at one level.
    row_number = F.row_number().over(
        Window.partitionBy("id_code", "pene_type").orderBy("month")
    )
    level_intervals = (
        members.repartition("id_code")
        .withColumn("spell", col("month") - row_number)
        .groupBy("id_code", "pene_type", "spell")
        .agg(F.min("month").alias("start"), (F.max("month") + 1).alias("end"))
    )
    first_purchases = (
        filter_not_null(sales, "id_code", "brand_id")
        .groupBy("id_code", "brand_id")
        .agg(to_month_number(F.min("created_at")).alias("bought"))
    )
    boundary_events = explode_variants(
        {"month": greatest("start", "bought"), "step": 1},
        {"month": col("end"), "step": -1},
    )
    series_keys = ["brand_id", "pene_type"]
    deltas = (
        level_intervals.join(first_purchases, "id_code")
        .filter("bought < end")
        .select(*series_keys, boundary_events)
        .groupBy(*series_keys, "month")
        .agg(F.sum("step").alias("step"))
    )
    buyer_counts = (
        add_total_rows(deltas, "pene_type", ALL)
        .groupBy(*series_keys, "month")
        .agg(
            running_total(F.sum("step"), series_keys, "month").alias(
                "payment_user_count"
            )
        )
        .withColumn(
            "next",
            lead("month").over(Window.partitionBy(*series_keys).orderBy("month")),
        )
        .filter("payment_user_count > 0")
        .withColumn("month", explode_periods(col("month"), col("next") - 1))
    )
    member_counts = add_total_rows(
        members.groupBy("month", "pene_type").count(), "pene_type", ALL
    )
    level_size = F.sum("count").over(Window.partitionBy("month", "pene_type"))
    combined_counts = union_all(buyer_counts, member_counts).withColumn(
        "user_count", level_size
    )
    return filter_not_null(combined_counts, "brand_id").select(
        last_day(month_number_to_date(col("month"))).cast("string").alias("dt"),
        *series_keys,
        "user_count",
        "payment_user_count",
        safe_divide("payment_user_count", "user_count").alias("pene_rate"),
    )


def compute_daily_reach(sales: DataFrame, end_date: date) -> DataFrame:
    """Compute each brand's daily cumulative and rolling 30-day buyers, and its share of shop buyers.

    Each purchase opens an interval that ends after 30 days or at the buyer's next purchase, if sooner.
    Emitting +1 at the start of each interval and -1 at its end turns the sliding distinct count into
    a running sum, without exploding to one row per buyer per day.
    """
    # A null brand_id represents the shop total.
    purchase_days = add_total_rows(
        filter_not_null(sales, "user_id", "brand_id"), "brand_id", None
    )
    purchase_days = purchase_days.select(
        "brand_id", "user_id", to_day_number("created_at").alias("day")
    ).distinct()
    buyer_window = Window.partitionBy("brand_id", "user_id").orderBy("day")
    active_intervals = purchase_days.withColumns(
        {
            "is_first": (F.row_number().over(buyer_window) == 1).cast("int"),
            "end": least(lead("day").over(buyer_window), col("day") + RECENT_DAYS),
        }
    )
    boundary_events = explode_variants(
        {"day": col("day"), "buyers_to_date": col("is_first"), "buyers_30d": 1},
        {"day": col("end"), "buyers_to_date": 0, "buyers_30d": -1},
    )
    count_columns = ["buyers_to_date", "buyers_30d"]
    buyer_counts = (
        active_intervals.select("brand_id", boundary_events)
        .groupBy("brand_id", "day")
        .agg(
            *(
                running_total(F.sum(name), ["brand_id"], "day").alias(name)
                for name in count_columns
            )
        )
    )

    is_shop = col("brand_id").isNull()
    day_window = Window.partitionBy("day")
    shop_totals = {
        f"shop_{name}": F.max(when(is_shop, col(name))).over(day_window)
        for name in count_columns
    }
    return (
        fill_gaps(buyer_counts, ["brand_id"], "day", day_number(end_date))
        .withColumns(shop_totals)
        .filter(~is_shop)
        .select(
            date_from_unix_date("day").alias("stat_date"),
            "brand_id",
            *count_columns,
            *shop_totals,
            safe_divide("buyers_to_date", "shop_buyers_to_date").alias("reach_to_date"),
            safe_divide("buyers_30d", "shop_buyers_30d").alias("reach_30d"),
        )
    )


def sku_penetration_month_end(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish each barcode's penetration by member level at each month end."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "sku_penetration_month_end",
        lambda: get_month_end_barcode_penetration(run.read("penetration_stats")),
    )


def brand_penetration_latest(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish each brand's penetration by member level from each month's latest snapshot."""
    run = Run(spark, source, **options)
    start_date = run.policy.start(PENETRATION_START_DATE)
    return publish(
        run,
        "brand_penetration_latest",
        lambda: get_latest_monthly_brand_penetration(
            run.read("penetration_stats"), start_date
        ),
    )


def brand_penetration_by_level(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Compute each brand's month-end penetration by member level from the order lines."""
    run = Run(spark, source, **options)
    return compute_member_penetration(run.sales(), run.read("seller_topic"))


def brand_reach_daily(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute each brand's daily share of cumulative and rolling 30-day buyers."""
    run = Run(spark, source, **options)
    return compute_daily_reach(run.sales(), run.yesterday)
