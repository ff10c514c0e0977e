"""Backfill the missing daily partitions of a table."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.plans.run import Run
from tallyhouse.sources.files import Location
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values

log = logging.getLogger(__name__)


def append_missing_days(
    source: DataFrame,
    target: PartitionedTable,
    end_date: date,
    days_per_write: int = 31,
) -> list[str]:
    """Backfill missing partitions through ``end_date``, oldest first, and return their dates.

    Complete partitions are not read or rewritten. A marker file tracks the batch in progress, so
    that a restart rewrites it instead of trusting partitions that may be partially written.
    """
    target.create(like=source)
    in_progress_marker = target.folder / "_under_way.json"
    complete_days = set(target.partitions()).difference(
        in_progress_marker.read_note().get("days", [])
    )
    dropped_days = _dropped_days_path(target).read_note().get("days", [])
    if dropped_days:
        complete_days -= set(dropped_days).difference(
            get_partition_values(target.read(dropped_days), "dt")
        )
    source_days = get_partition_values(
        source.filter(col("dt") <= end_date.isoformat()), "dt"
    )
    missing_days = [day for day in source_days if day not in complete_days]
    for offset in range(0, len(missing_days), days_per_write):
        batch = missing_days[offset : offset + days_per_write]
        in_progress_marker.write_note(days=batch)
        target.replace_partitions(source.filter(col("dt").isin(batch)))
        in_progress_marker.write_note()
        log.info(
            "%s: added %d days through %s", target.folder.path, len(batch), batch[-1]
        )
    return missing_days


def record_dropped_days(target: PartitionedTable, days: Iterable[str]) -> None:
    """Record ``days`` as dropped, so that their empty partitions are not treated as complete."""
    already_dropped = _dropped_days_path(target).read_note().get("days", [])
    _dropped_days_path(target).write_note(days=sorted({*already_dropped, *days}))


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count rows and distinct events per arrival date."""
    return events.groupBy("dt").agg(
        count("*").alias("row_count"), count_distinct("event_id").alias("event_cnt")
    )


def event_backfill(spark: SparkSession, source: str, **options) -> DataFrame:
    """Backfill the copy of the tracking events and return daily counts for the added partitions."""
    run = Run(spark, source, **options)
    target = run.partitioned_table("track_events", "dt")
    added_days = append_missing_days(run.read("track_events"), target, run.yesterday)
    return count_daily_events(target.read(added_days))


def _dropped_days_path(target: PartitionedTable) -> Location:
    return target.folder / "_dropped.json"
