"""Keep a report up to date with a scheduler that triggers multiple times a day."""

from collections.abc import Callable
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.gates import if_behind
from tallyhouse.plans.jobs import LoadJob, Outcome, run_job
from tallyhouse.plans.run import Run


def get_business_date(timestamp: datetime, time_zone: str) -> date:
    """Convert ``timestamp``, which must be timezone-aware, to a date in the business time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(ZoneInfo(time_zone)).date()


def refresh_report(
    spark: SparkSession,
    source: str,
    report: Callable[[Run], DataFrame],
    target: str,
    triggered_at: datetime,
    time_zone: str,
    **options,
) -> Outcome:
    """Handle a scheduler trigger: load ``report`` once a day, as soon as its snapshots arrive.

    The job is skipped if the target was built from the expected date or later, and waits if a
    snapshot is late. Neither case writes anything, so the table is never emptied or rolled back.
    """
    run = Run(
        spark, source, run_day=get_business_date(triggered_at, time_zone), **options
    )
    return run_job(run, LoadJob(target, lambda: report(run), if_behind))
