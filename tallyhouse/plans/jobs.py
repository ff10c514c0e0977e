"""Load jobs: check a load condition, export to a dated CSV folder, then load it into a table."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import DataFrame

from tallyhouse.operators.changes import checksum
from tallyhouse.plans.gates import LoadCondition, if_missing, record_build
from tallyhouse.plans.run import Run, validate_table_name
from tallyhouse.sources.tables import WriteMode

log = logging.getLogger(__name__)

# Spark config key for the delay, in seconds, before retrying a failed task.
RETRY_DELAY_SETTING = "spark.tallyhouse.retryDelaySeconds"

# Callback invoked with the target and task name ("export" or "load") after a task succeeds.
TaskListener = Callable[[str, str], None]
Result = TypeVar("Result")


@dataclass(frozen=True)
class LoadJob:
    """Definition of a table load. The query is built only if the ``gate`` condition passes.

    Multiple jobs may append to the same table on the same day, each exactly once. Jobs are
    identified by ``identity``, any string that is stable across runs, or else by a content
    checksum. If ``waits`` is false, a missing snapshot is treated as empty.
    """

    target: str
    query: Callable[[], DataFrame]
    gate: LoadCondition = if_missing
    mode: WriteMode = WriteMode.REPLACE
    identity: str | None = None
    waits: bool = True

    @property
    def is_known_by_its_rows(self) -> bool:
        """Whether only a content checksum distinguishes this job from others on the same target."""
        return self.mode == WriteMode.APPEND and self.identity is None

    @property
    def label(self) -> str:
        """The name of the job's export and completion marker."""
        if self.mode == WriteMode.APPEND and self.identity is not None:
            return validate_table_name(f"{self.target}_{_digest(self.identity)}")
        return validate_table_name(self.target)


class Status(StrEnum):
    """The final status of a job."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    WAITING = "waiting"
    FAILED = "failed"
    REJECTED = "rejected"


@dataclass(frozen=True)
class Outcome:
    """A job's final status, with a reason if it was neither loaded nor skipped."""

    status: Status
    reason: str | None = None


def log_task(target: str, task: str) -> None:
    """Log task completion. This is the default task listener."""
    log.info("%s: %s finished", target, task)


def publish(
    run: Run,
    target: str,
    query: Callable[[], DataFrame],
    condition: LoadCondition = if_missing,
) -> DataFrame:
    """Overwrite a reporting table with the query result if ``condition`` passes; return the table.

    If the initial load is still waiting for a snapshot, return the unpublished result instead.
    """
    run_job(run, LoadJob(target, query, condition))
    table = run.target(target)
    return table.read() if table.exists() else query()


def run_job(run: Run, job: LoadJob, on_task_end: TaskListener = log_task) -> Outcome:
    """Run a single job, retrying a failed task once before raising its error.

    If the query reads a snapshot that has not arrived, the job writes nothing and reports that it
    is waiting, so a later run can load that day. Each task writes a completion marker to the output
    folder so that a resumed run can skip it. A load that ends before writing its marker is safe to
    repeat because it is idempotent: it overwrites the table or appends with the same load ID.
    """
    target = run.target(job.target)
    export = run.export(job.label)
    load_marker = (
        run.folder / "loaded" / run.yesterday.isoformat() / f"{job.label}.json"
    )
    can_resume = run.resume and not job.is_known_by_its_rows
    if (can_resume and load_marker.read_note() and target.exists()) or not job.gate(
        run, target
    ):
        log.info("%s: nothing to do", job.target)
        return Outcome(Status.SKIPPED)

    def export_if_ready() -> list[str]:
        df, missing_snapshots = run.build(job.query) if job.waits else (job.query(), [])
        if not missing_snapshots:
            export.write(df)
        return missing_snapshots

    def load() -> None:
        df = export.read()
        identity = _content_checksum(df) if job.is_known_by_its_rows else job.label
        target.write(df, job.mode, _load_id(run, identity))

    if not (can_resume and export.is_finished()):
        if missing_snapshots := _run_with_retry(
            run, f"export of {job.target}", export_if_ready
        ):
            reason = f"waiting for {', '.join(missing_snapshots)}"
            log.warning("%s: %s", job.target, reason)
            return Outcome(Status.WAITING, reason)
        on_task_end(job.target, "export")
    _run_with_retry(run, f"load of {job.target}", load)
    record_build(run, target)
    load_marker.write_note(target=target.name, mode=job.mode)
    on_task_end(job.target, "load")
    return Outcome(Status.LOADED)


def run_jobs(
    run: Run, jobs: Iterable[LoadJob], on_task_end: TaskListener = log_task
) -> list[Outcome]:
    """Run jobs in order, reporting failures without stopping the remaining jobs."""
    outcomes = []
    for job in jobs:
        try:
            outcomes.append(run_job(run, job, on_task_end))
        except Exception as error:
            log.error("%s failed: %s", job.target, summarize_error(error))
            outcomes.append(Outcome(Status.FAILED, reason=summarize_error(error)))
    return outcomes


def append_change_log(run: Run, target: str, changes: DataFrame) -> None:
    """Append ``changes`` to a table with a ``run_day`` column, preserving earlier entries."""
    log_df = changes.selectExpr(f"DATE '{run.run_day}' AS run_day", "*")
    run.target(target).write(
        log_df, WriteMode.APPEND, _load_id(run, _content_checksum(changes))
    )


def summarize_error(error: Exception) -> str:
    """Summarize an error in one line, using the more informative root cause for JVM errors."""
    cause = getattr(error, "java_exception", None)
    while cause and cause.getCause():
        cause = cause.getCause()
    return str(cause or f"{type(error).__name__}: {error}").strip().splitlines()[0]


def _content_checksum(df: DataFrame) -> str:
    return str(df.agg(checksum(df.columns)).first()[0])


def _load_id(run: Run, identity: str) -> str:
    return f"{run.yesterday}-{_digest(identity)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _run_with_retry(run: Run, task_name: str, task: Callable[[], Result]) -> Result:
    try:
        return task()
    except Exception as error:
        log.warning(
            "%s failed and is tried again: %s", task_name, summarize_error(error)
        )
        time.sleep(float(run.spark.conf.get(RETRY_DELAY_SETTING, "0")))
        return task()
