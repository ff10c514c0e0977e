"""Distinct visitor counts (``uv``) by period for each brand, all goods pages and the whole shop."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    to_date,
    trunc,
    when,
)

from tallyhouse.functions.codes import parse_integer
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    is_on_or_after,
    truncate_to_hour,
)
from tallyhouse.operators.lines import filter_not_null, resolve_brand_id
from tallyhouse.operators.rollups import distinct_rollup, explode_variants, union_all
from tallyhouse.operators.snapshots import read_since
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run
from tallyhouse.sources.partitioned import get_partition_values
from tallyhouse.sources.scratch import store, temporary_folder

# Retention of hourly rows in days, for individual brands and for higher rollup levels.
BRAND_HOURLY_DAYS = 3
HOURLY_DAYS = 10

GOODS_PAGES, SHOP_DAYS, SHOP_HOURS = range(3)

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB, with about 0.8% relative error.
SKETCH_LG_CONFIG_K = 14


def count_distinct_visitors(
    events: DataFrame,
    brands: DataFrame,
    run_date: date,
    start_date: date = REPORT_START_DATE,
) -> DataFrame:
    """Count exact distinct visitors by day, month and year, and by hour for recent days.

    Goods pages use the device's event time, and brands missing from the ``brands`` snapshot are
    grouped under a null ID. Shop-wide counts use the ingestion date, except hourly counts, which
    use event time. These three cases share one rollup keyed by ``track``, so the events are read
    and shuffled once.
    """
    hourly_start_date = run_date - timedelta(HOURLY_DAYS)
    counts = distinct_rollup(
        _expand_events_by_track(
            read_since(events, start_date), brands, hourly_start_date
        ),
        keys=["track"],
        time="time",
        periods=_calendar_periods("time") | {"hour": col("time")},
        levels={"brand": ["brand_id"], "brand group": []},
        counts={"uv": col("user_id")},
    )
    is_goods = col("track") == GOODS_PAGES
    retention_cutoffs = {
        ("brand", "hour"): run_date - timedelta(BRAND_HOURLY_DAYS),
        ("brand group", "hour"): hourly_start_date,
        ("brand group", "day"): start_date,
    }
    for (level, grain), cutoff in retention_cutoffs.items():
        is_exempt = ~is_goods | (col("level") != level) | (col("period_kind") != grain)
        counts = counts.filter(is_exempt | is_on_or_after("period", cutoff))
    grain_matches_track = (col("period_kind") == "hour") == (col("track") == SHOP_HOURS)
    return counts.filter(
        is_goods | (grain_matches_track & (col("level") != "brand"))
    ).select(
        col("period_kind").alias("date_dim_level"),
        when(is_goods, col("level")).otherwise("all brands").alias("prod_dim_level"),
        substring(col("period").cast("string"), 1, len("yyyy-MM-dd HH:mm")).alias(
            "datetime"
        ),
        "brand_id",
        "uv",
    )


def build_daily_visitor_sketches(
    events: DataFrame, start_date: date = REPORT_START_DATE
) -> DataFrame:
    """Build an HLL sketch of visitors per ingestion date and brand. A null brand means the shop."""
    is_goods = col("src") == "goods"
    return (
        filter_not_null(read_since(events, start_date), "user_id")
        .withColumn("brand_id", when(is_goods, parse_integer(col("brand_id"))))
        .filter("brand_id IS NOT NULL OR src = 'platform'")
        .groupBy("dt", "brand_id")
        .agg(hll_sketch_agg("user_id", SKETCH_LG_CONFIG_K).alias("visitors"))
    )


def merge_visitor_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors by day, month and year by merging the daily sketches."""
    day = to_date("dt")
    periods = explode_variants(
        {"date_dim_level": "day", "period_start": day},
        {"date_dim_level": "month", "period_start": trunc(day, "month")},
        {"date_dim_level": "year", "period_start": trunc(day, "year")},
    )
    levels = expr(
        "if(brand_id IS NULL, array('all brands'), array('brand', 'brand group'))"
    )
    return (
        sketches.select("*", periods)
        .withColumn("prod_dim_level", explode(levels))
        .withColumn("brand_id", expr("if(prod_dim_level = 'brand', brand_id, NULL)"))
        .groupBy("date_dim_level", "prod_dim_level", "period_start", "brand_id")
        .agg(hll_sketch_estimate(hll_union_agg("visitors")).alias("uv"))
    )


def uv_rollup(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish distinct visitor counts for brands and the shop by hour, day, month and year."""
    run = Run(spark, source, **options)

    def build_report() -> DataFrame:
        events = run.read("track_events")
        brands = run.snapshot("brand_dim")
        return count_distinct_visitors(
            events, brands, run.run_day, run.policy.start(REPORT_START_DATE)
        )

    return publish(run, "uv_rollup", build_report)


def uv_rollup_approx(spark: SparkSession, source: str, **options) -> DataFrame:
    """Incrementally store daily visitor sketches and estimate visitors by day, month and year.

    Each run processes all missing dates, including late-arriving ones, and reprocesses the latest
    stored date, which may have been incomplete. A refresh recomputes all dates.
    """
    run = Run(spark, source, **options)
    table = run.partitioned_table("visitor_sketches", "month")
    sketches = build_daily_visitor_sketches(
        run.read("track_events"), run.policy.start(REPORT_START_DATE)
    )
    sketches = sketches.withColumn("month", trunc("dt", "month"))
    table.create(like=sketches)
    table.recover()
    completed_dates = (
        [] if run.refresh else get_partition_values(table.read(), "dt")[:-1]
    )
    with temporary_folder(spark, "sketches") as temp_dir:
        new_sketches = store(
            sketches.filter(~col("dt").isin(completed_dates)), temp_dir
        )
        affected_months = get_partition_values(new_sketches, "month")
        unchanged_sketches = table.read(affected_months).filter(
            ~col("dt").isin(get_partition_values(new_sketches, "dt"))
        )
        table.rewrite_partitions(
            union_all(unchanged_sketches, new_sketches), affected_months
        )
    return merge_visitor_sketches(table.read())


def _expand_events_by_track(
    events: DataFrame, brands: DataFrame, hourly_start_date: date
) -> DataFrame:
    """Explode each event into one row per applicable ``track``, with that track's ``time``."""
    is_goods = col("src") == "goods"
    is_recent = is_on_or_after("event_time", hourly_start_date)
    tracks = (
        when(is_goods, lit([GOODS_PAGES]))
        .when(is_recent, lit([SHOP_DAYS, SHOP_HOURS]))
        .otherwise(lit([SHOP_DAYS]))
    )
    # Truncate older events to the day up front to avoid shuffling hours that are not reported.
    time_bucket = (
        when(col("track") == SHOP_DAYS, to_date("dt").cast("timestamp_ntz"))
        .when(is_recent, truncate_to_hour("event_time"))
        .otherwise(to_date("event_time").cast("timestamp_ntz"))
    )
    visits = events.filter(
        "src = 'platform' OR (src = 'goods' AND brand_id IS NOT NULL)"
    )
    return (
        resolve_brand_id(
            visits.withColumn("brand_id", when(is_goods, col("brand_id"))), brands
        )
        .withColumn("track", explode(tracks))
        .withColumn("time", time_bucket)
    )


def _calendar_periods(time_column: str) -> dict[str, Column]:
    day = to_date(time_column)
    period_starts = {
        "year": trunc(day, "year"),
        "month": trunc(day, "month"),
        "day": day,
    }
    return {
        grain: start.cast("timestamp_ntz") for grain, start in period_starts.items()
    }
