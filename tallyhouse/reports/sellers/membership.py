"""Reseller member counts and level transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, last_day, to_date, when

from tallyhouse.functions.codes import APPROVED, region_label, sharer_label
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    is_on_or_after,
    month_label,
    month_number,
    to_month_number,
)
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import explode_variants, merge_summaries
from tallyhouse.operators.series import fill_gaps, running_total
from tallyhouse.operators.snapshots import (
    join_on_day,
    read_since,
    build_validity_periods,
)
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

MEMBER_ATTRIBUTES = ("member_level", "is_sharer", "sharer_level", "user_area")
MEMBER_LABELS = ("is_sharer", "sharer_level", "user_region")


def count_daily_members(
    seller_topic: DataFrame, start_date: date = REPORT_START_DATE
) -> DataFrame:
    """Count members by snapshot date, level, sharer status and region."""
    return (
        _add_member_labels(seller_topic, start_date)
        .groupBy(
            col("dt").alias("date"), col("member_level").alias("level"), *MEMBER_LABELS
        )
        .agg(count("*").alias("reseller_count"))
    )


def count_level_transitions(seller_topic: DataFrame) -> DataFrame:
    """Count members by transition type and old and new level between consecutive month ends.

    A member missing at the start is labeled ``joined``, or ``returned`` if found in any earlier
    snapshot. A member missing at the end is labeled ``left``, or ``absent`` if found in any later
    snapshot. The rest are labeled ``rose``, ``fell`` or ``stayed``, or ``unknown`` if a level is null.
    A month is only reported if both its opening and closing snapshots exist.
    """
    day = to_date("dt")
    month = to_month_number(day)
    is_month_end = day == last_day(day)
    level = when(is_month_end, col("member_level"))
    null_defaults = dict.fromkeys(
        ("seen", "was_there", "is_there", "level_pre", "level_post")
    )
    boundary_rows = explode_variants(
        null_defaults
        | {"month": month + 1, "was_there": is_month_end, "level_pre": level},
        null_defaults
        | {
            "month": month,
            "is_there": is_month_end,
            "level_post": level,
            "seen": month,
        },
    )
    member_window = Window.partitionBy("id_code")
    seen_range = {
        "first_seen": F.min("seen").over(member_window),
        "last_seen": F.max("seen").over(member_window),
    }
    transition_type = expr("""
        CASE WHEN was_there IS NOT TRUE THEN if(first_seen < month, 'returned', 'joined')
             WHEN is_there IS NOT TRUE THEN if(last_seen > month, 'absent', 'left')
             WHEN level_post > level_pre THEN 'rose' WHEN level_post < level_pre THEN 'fell'
             WHEN level_post = level_pre THEN 'stayed' ELSE 'unknown' END
    """)
    transitions = (
        merge_summaries(
            ["id_code", "month"], seller_topic.select("id_code", boundary_rows)
        )
        .withColumns(seen_range)
        .filter("was_there OR is_there")
        .groupBy("month", transition_type.alias("move"), "level_pre", "level_post")
        .agg(count("*").alias("member_cnt"))
    )
    has_opening_snapshot, has_closing_snapshot = (
        bool_or(~col("move").isin(*excluded_types)).over(Window.partitionBy("month"))
        for excluded_types in (("joined", "returned"), ("left", "absent"))
    )
    return (
        transitions.withColumn(
            "is_compared", has_opening_snapshot & has_closing_snapshot
        )
        .filter("is_compared")
        .withColumn("month", month_label(col("month")))
        .drop("is_compared")
    )


def filter_approved_applications(applications: DataFrame) -> DataFrame:
    """Return only the approved applications."""
    return applications.filter(col("audit_status") == APPROVED)


def count_level_changes(
    applications: DataFrame,
    seller_topic: DataFrame,
    start_date: date = REPORT_START_DATE,
) -> DataFrame:
    """Count approved level changes by day, old and new level, and member labels as of that day.

    Changes with no member snapshot for that day are kept, with null labels.
    """
    change_columns = ["level_post", "level_pre", "level_change_type"]
    changes = (
        filter_approved_applications(applications)
        .filter(is_on_or_after("audit_at", start_date))
        .select(
            "id_code", to_date("audit_at"), "applay_level", "old_level", "change_type"
        )
        .toDF("id_code", "date", *change_columns)
        .groupBy("id_code", "date", *change_columns)
        .count()
    )
    members = _add_member_labels(seller_topic, start_date).select(
        "id_code", "dt", *MEMBER_LABELS
    )
    return (
        join_on_day(changes, members, "id_code", "date")
        .groupBy("date", *MEMBER_LABELS, *change_columns)
        .agg(F.sum("count").alias("reseller_count"))
        .withColumn("date", col("date").cast("string"))
    )


def count_new_members_by_level(applications: DataFrame) -> DataFrame:
    """Count the members (``entered``) first approved for each ``level``, by ``month`` number."""
    return (
        filter_not_null(
            filter_approved_applications(applications),
            "id_code",
            "audit_at",
            "applay_level",
        )
        .groupBy("id_code", col("applay_level").alias("level"))
        .agg(to_month_number(F.min("audit_at")).alias("month"))
        .groupBy("level", "month")
        .agg(count("*").alias("entered"))
    )


def summarize_recruitment(applications: DataFrame, end_month: date) -> DataFrame:
    """Count each level's new and cumulative members for every month since its first approval."""
    monthly_counts = count_new_members_by_level(applications).withColumn(
        "cumulative_member_cnt", running_total("entered", ["level"], "month")
    )
    return fill_gaps(
        monthly_counts, ["level"], "month", month_number(end_month), ["entered"]
    ).select(
        month_label(col("month")).alias("date"),
        "level",
        col("entered").alias("mtd_new_member_cnt"),
        "cumulative_member_cnt",
    )


def seller_base_daily(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish daily member counts by level, sharer status and region."""
    run = Run(spark, source, **options)
    start_date = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "seller_base_daily",
        lambda: count_daily_members(run.read("seller_topic"), start_date),
    )


def seller_level_changes(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish daily approved level changes by sharer status and region."""
    run = Run(spark, source, **options)
    start_date = run.policy.start(REPORT_START_DATE)
    return publish(
        run,
        "seller_level_changes",
        lambda: count_level_changes(
            run.snapshot("level_applications"), run.read("seller_topic"), start_date
        ),
    )


def seller_level_flows(spark: SparkSession, source: str, **options) -> DataFrame:
    """Break down each month's change in member count by who joined, left or changed level."""
    return count_level_transitions(Run(spark, source, **options).read("seller_topic"))


def platform_recruit(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish new and cumulative member counts by level and month."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "platform_recruit",
        lambda: summarize_recruitment(
            run.snapshot("level_applications"), run.yesterday
        ),
    )


def seller_level_history(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rebuild the SCD Type 2 history table for point-in-time lookups of member attributes."""
    run = Run(spark, source, **options)
    history_table = run.target("seller_level_history")
    history_table.write(
        build_validity_periods(run.read("seller_topic"), "id_code", MEMBER_ATTRIBUTES)
    )
    return history_table.read()


def _add_member_labels(seller_topic: DataFrame, start_date: date) -> DataFrame:
    labels = {"is_sharer": sharer_label(), "user_region": region_label()}
    return read_since(seller_topic, start_date).withColumns(labels)
