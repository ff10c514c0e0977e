"""Resumable daily runs of load jobs."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators.rollups import union_all
from tallyhouse.plans.gates import always
from tallyhouse.plans.jobs import (
    LoadJob,
    Outcome,
    Status,
    TaskListener,
    log_task,
    run_jobs,
)
from tallyhouse.plans.run import Run
from tallyhouse.sources.tables import WriteMode

ARCHIVED_TABLES = ("seller_topic", "order_goods", "aftersale_tickets")


def resume_daily_jobs(
    run: Run, jobs: Iterable[LoadJob], on_task_end: TaskListener = log_task
) -> list[Outcome]:
    """Run ``jobs``, skipping work already completed by earlier runs for the same day."""
    return run_jobs(
        replace(run, output=run.folder.path, resume=True), jobs, on_task_end
    )


def build_archive_job(run: Run, table: str) -> LoadJob:
    """Build a job that appends yesterday's snapshot of ``table`` to a target of the same name."""
    return LoadJob(
        table, lambda: run.snapshot(table), always, WriteMode.APPEND, "archive"
    )


def snapshot_archive(
    spark: SparkSession, source: str, tables: Sequence[str] = ARCHIVED_TABLES, **options
) -> DataFrame:
    """Append yesterday's snapshots to their history tables exactly once; return daily row counts.

    If a table fails, the others are still appended before the error is raised. A snapshot that
    has not arrived is left for a later run.
    """
    run = Run(spark, source, **options)
    outcomes = resume_daily_jobs(
        run, [build_archive_job(run, table) for table in tables]
    )
    by_table = dict(zip(tables, outcomes))
    if failures := {
        name: outcome.reason
        for name, outcome in by_table.items()
        if outcome.status is Status.FAILED
    }:
        raise RuntimeError(f"not archived: {failures}")
    archives = (
        _read_archive(run, table).select(lit(table).alias("table"), "dt")
        for table in tables
    )
    return (
        union_all(*archives).groupBy("table", "dt").agg(count("*").alias("row_count"))
    )


def _read_archive(run: Run, table: str) -> DataFrame:
    history = run.target(table)
    return history.read() if history.exists() else run.read(table).limit(0)
