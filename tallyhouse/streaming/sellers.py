"""Streaming jobs for member snapshots and level applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
)

from tallyhouse.functions.codes import DOWNGRADE, REGISTRATION, region_label
from tallyhouse.functions.periods import EPOCH, REPORT_START_DATE
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.snapshots import join_as_of
from tallyhouse.plans.run import Run
from tallyhouse.reports.sellers.membership import (
    MEMBER_ATTRIBUTES,
    filter_approved_applications,
)
from tallyhouse.streaming.runner import catch_up
from tallyhouse.streaming.upserts import MergeOnReadTable, VersionedSummary, id_range


def to_member_state_rows(seller_topic: DataFrame) -> DataFrame:
    """Convert each snapshot row to a member state row covering only that snapshot date."""
    return seller_topic.select(
        "id_code",
        *MEMBER_ATTRIBUTES,
        col("dt").alias("first_dt"),
        col("dt").alias("last_dt"),
        col("member_level").alias("top_level"),
        id_range("id_code"),
    )


def current_members(sightings: DataFrame) -> DataFrame:
    """Return one row per member with the latest attributes, first/last dates and highest level."""
    return (
        sightings.groupBy("id_code", "id_range")
        .agg(
            max_by(struct(*MEMBER_ATTRIBUTES), "last_dt").alias("newest"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.max("top_level").alias("top_level"),
        )
        .select("id_code", "newest.*", "first_dt", "last_dt", "top_level", "id_range")
    )


def get_application_versions(applications: DataFrame) -> DataFrame:
    """Select applications with their audit day and month; unaudited ones get the epoch month."""
    audit_day = to_date("audit_at")
    return applications.select(
        "apply_id",
        "dt",
        "id_code",
        "change_type",
        "audit_status",
        audit_day.alias("audit_day"),
        trunc(coalesce(audit_day, lit(EPOCH)), "month").alias("month"),
    )


def count_daily_level_changes(
    applications: DataFrame, seller_topic: DataFrame
) -> DataFrame:
    """Count approved registrations, upgrades and downgrades by day and region as of that day.

    Only the applicants' snapshot rows up to the latest audit day are shuffled.
    """
    conditions = {
        "registrations": f"change_type = {REGISTRATION}",
        "upgrades": f"(change_type IN ({REGISTRATION}, {DOWNGRADE})) IS NOT TRUE",
        "downgrades": f"change_type = {DOWNGRADE}",
    }
    daily_counts = (
        filter_approved_applications(applications)
        .filter(col("audit_day") >= REPORT_START_DATE)
        .groupBy("id_code", "audit_day", "month")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    max_audit_day = daily_counts.agg(F.max("audit_day")).first()[0] or EPOCH
    regions = (
        seller_topic.filter(col("dt") <= max_audit_day.isoformat())
        .join(
            broadcast_if_small(daily_counts.select("id_code").distinct()),
            "id_code",
            "left_semi",
        )
        .select("id_code", "dt", region_label().alias("user_region"))
    )
    return (
        join_as_of(daily_counts, regions, "id_code", "audit_day")
        .groupBy("audit_day", "user_region", "month")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def stream_seller_current(
    spark: SparkSession, source: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Upsert newly arrived snapshots into the current members table."""
    run = Run(spark, source, **options)
    member_states = to_member_state_rows(
        run.warehouse.stream("seller_topic", files_per_batch)
    )
    members = MergeOnReadTable(
        run.partitioned_table("current_members", "id_range"), current_members
    )
    members.open(like=member_states)

    def upsert_batch(batch_df: DataFrame) -> None:
        members.add(current_members(batch_df), members.partitions_of(batch_df))

    catch_up(run, "current_members", member_states, upsert_batch)
    return members.read().drop("id_range")


def stream_level_changes(
    spark: SparkSession, source: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Incrementally update daily level changes from new, revised and withdrawn approvals."""
    run = Run(spark, source, **options)
    applications = get_application_versions(
        run.warehouse.stream("level_applications", files_per_batch)
    )
    level_changes = VersionedSummary(
        index=run.partitioned_table("application_ids", "id_range"),
        versions=run.partitioned_table("application_versions", "month"),
        summary=run.partitioned_table("daily_level_changes", "month"),
        key="apply_id",
        summarise=lambda df: count_daily_level_changes(df, run.read("seller_topic")),
    )
    level_changes.open(like=applications)
    catch_up(run, "application_versions", applications, level_changes.absorb)
    return level_changes.summary.read().drop("month")
