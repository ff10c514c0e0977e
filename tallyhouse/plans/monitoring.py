"""Data quality and freshness checks on the warehouse tables that feed the daily reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.measures import zero_if_null, total
from tallyhouse.functions.periods import ONE_DAY, month_start
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import explode_variants, union_all
from tallyhouse.operators.series import build_date_spine
from tallyhouse.operators.snapshots import LOOKBACK_DAYS
from tallyhouse.plans.run import Run

# For each cadence, a function from the run day to the latest ``dt`` expected by then.
CADENCES = {
    "daily": lambda run_day: run_day - ONE_DAY,
    "daily, two days late": lambda run_day: run_day - timedelta(3),
    "monthly": lambda run_day: month_start(run_day - ONE_DAY),
}

# The cadence of each dated table, keyed by ``src`` where related sources share a table.
DATED_SOURCES = {
    "order_goods": {None: "daily"},
    "track_events": {"goods": "daily", "platform": "daily"},
    "aftersale_tickets": {None: "daily"},
    "seller_topic": {None: "daily"},
    "level_applications": {None: "daily"},
    "trade_stats": {"barcode_day": "daily"}
    | dict.fromkeys(("barcode_month", "brand_month", "platform_month"), "monthly"),
    "penetration_stats": {"sku": "daily", "brand": "daily"},
    "visit_stats": dict.fromkeys(
        ("brand", "platform_level", "platform_login"), "daily, two days late"
    ),
    "goods_sku": {None: "daily"},
    "brand_dim": {None: "daily"},
    "plan_figures": {"forecast": "monthly"},
}

# Row-level checks, as SQL predicates that are true for an invalid order line.
ORDER_LINE_FAILURE_CONDITIONS = {
    "no_buyer": "user_id IS NULL OR id_code IS NULL",
    "no_barcode": "bar_code IS NULL OR bar_code = ''",
    "bad_flag": "(is_free_goods IN ('Y', 'N') AND is_zero_amount IN ('Y', 'N')) IS NOT TRUE",
    "bad_amount": "(gmv >= 0 AND order_goods_amount >= 0) IS NOT TRUE",
    "after_snapshot": "to_date(created_at) > to_date(dt)",
}


def audit_order_lines(
    order_goods: DataFrame, skus: DataFrame, brands: DataFrame, seller_topic: DataFrame
) -> DataFrame:
    """Count the rows that fail each data quality check, per order snapshot.

    SKUs and brands are looked up in the given snapshots, and members in the snapshot matching the
    line's ``dt``. Lines are pre-aggregated by join key so that best sellers do not skew the join.
    """

    def count_orphans(check_name: str, dim_df: DataFrame) -> DataFrame:
        key = dim_df.columns[-1]
        key_counts = (
            filter_not_null(order_goods, key)
            .groupBy("dt", key)
            .agg(count("*").alias(check_name))
        )
        return key_counts.join(dim_df, dim_df.columns, "left_anti").drop(key)

    check_results = union_all(
        order_goods.groupBy("dt").agg(
            count("*").alias("checked_rows"),
            *(
                count_if(expr(condition)).alias(check_name)
                for check_name, condition in ORDER_LINE_FAILURE_CONDITIONS.items()
            ),
        ),
        order_goods.groupBy("dt", "order_goods_id")
        .agg((count("*") - 1).alias("repeated_line"))
        .drop("order_goods_id"),
        count_orphans("unknown_sku", skus.select("sku_id")),
        count_orphans("unknown_brand", brands.select("brand_id")),
        count_orphans("unknown_member", seller_topic.select("dt", "id_code")),
    )
    counts = (
        total(column).alias(column) for column in check_results.drop("dt").columns
    )
    return (
        check_results.groupBy("dt")
        .agg(*counts)
        .unpivot(["dt", "checked_rows"], None, "check_name", "failed_rows")
        .select("dt", "check_name", "checked_rows", "failed_rows")
    )


def find_fallback_snapshots(
    tickets: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find the latest prior snapshot within ``lookback_days`` of each run day in the range."""
    in_window = col("dt").between(
        str(start_date - timedelta(lookback_days)), str(end_date - ONE_DAY)
    )
    candidates = (
        tickets.filter(in_window)
        .groupBy("dt")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticket_id").alias("ticket_cnt"),
        )
        .withColumn("age_days", explode(sequence(lit(1), lit(lookback_days))))
        .select(date_add("dt", "age_days").alias("run_day"), struct("*").alias("offer"))
        .filter(col("run_day").between(start_date, end_date))
    )
    return (
        union_all(
            build_date_spine(tickets.sparkSession, "run_day", start_date, end_date),
            candidates,
        )
        .groupBy("run_day")
        .agg(min_by("offer", "offer.age_days").alias("newest"))
        .select(
            "run_day",
            col("newest.dt").alias("snapshot_dt"),
            "newest.age_days",
            zero_if_null("newest.row_count").alias("row_count"),
            zero_if_null("newest.ticket_cnt").alias("ticket_cnt"),
        )
    )


def source_quality_audit(spark: SparkSession, source: str, **options) -> DataFrame:
    """Count issues per order snapshot that make reports drop, double-count or mislabel lines."""
    run = Run(spark, source, **options)
    return audit_order_lines(
        run.read("order_goods"),
        run.snapshot("goods_sku"),
        run.snapshot("brand_dim"),
        run.read("seller_topic"),
    )


def latest_snapshot_lookback(
    spark: SparkSession, source: str, days_back: int = 5, days_ahead: int = 3, **options
) -> DataFrame:
    """Report the fallback ticket snapshot, if any, for each date around the run day."""
    run = Run(spark, source, **options)
    start_date = run.run_day - timedelta(days_back)
    end_date = run.run_day + timedelta(days_ahead)
    return find_fallback_snapshots(run.read("aftersale_tickets"), start_date, end_date)


def warehouse_freshness(spark: SparkSession, source: str, **options) -> DataFrame:
    """Report how many days each source of each warehouse table lags its expected cadence.

    A month is represented by its first day. An empty source is flagged as late with a null lag.
    """
    run = Run(spark, source, **options)
    expectations = (
        {
            "table_name": name,
            "src": src,
            "cadence": cadence,
            "due_day": CADENCES[cadence](run.run_day),
        }
        for name, sources in DATED_SOURCES.items()
        for src, cadence in sources.items()
    )
    expected_df = spark.range(1, numPartitions=1).select(
        explode_variants(*expectations)
    )
    actual_dfs = (
        run.warehouse.newest_days(name, sources).select(
            lit(name).alias("table_name"), "dt", *(() if None in sources else ("src",))
        )
        for name, sources in DATED_SOURCES.items()
        if run.warehouse.has(name)
    )
    lag_days = datediff("due_day", "last_day")
    return (
        union_all(expected_df.withColumn("dt", lit(None).cast("string")), *actual_dfs)
        .groupBy("table_name", "src")
        .agg(
            F.max("cadence").alias("cadence"),
            F.max("due_day").alias("due_day"),
            to_date(F.max("dt")).alias("last_day"),
        )
        .filter("cadence IS NOT NULL")
        .withColumn("days_behind", when(lag_days < 0, 0).otherwise(lag_days))
        .withColumn("is_late", expr("days_behind IS DISTINCT FROM 0"))
    )
