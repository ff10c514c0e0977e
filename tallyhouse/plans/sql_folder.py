"""Load jobs defined in SQL files, so that analysts can add jobs without writing Python.

A job file contains a YAML header followed by a single query against the warehouse tables::

    /* ----- params start -----
    table_name: paid_lines   # required
    database: bi             # the default
    if_exist: replace        # replace (default), fail or append
    wait_for: order_goods    # optional: tables that must have yesterday's snapshot
    ----- params end ----- */
    SELECT * FROM order_goods WHERE dt = :yesterday AND paid_at IS NOT NULL

The ``:yesterday`` (string) and ``:run_day`` (date) parameters are substituted. The query runs on
Spark as described in :mod:`~tallyhouse.plans.dialect`, unless a remote warehouse is given. Other
header keys, such as a schedule, are left to the orchestrator.
"""

import configparser
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tallyhouse.plans.dialect import QuerySession, fill_in_days
from tallyhouse.plans.gates import if_missing
from tallyhouse.plans.jobs import LoadJob, Outcome, Status, summarize_error, run_jobs
from tallyhouse.plans.run import Run, validate_table_name
from tallyhouse.sources.files import Location
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import WriteMode

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

# Delimiters of a job file's header.
HEADER_START = "/* ----- params start -----"
HEADER_END = "----- params end ----- */"
DEFAULT_DATABASE = "bi"
TRAILING_SEMICOLON_PATTERN = re.compile(r";\s*+(--.*+\s*+)*\Z")


@dataclass(frozen=True)
class JobFile:
    """The parsed contents of a valid job file."""

    target: str
    mode: WriteMode
    query: str
    wait_for: tuple[str, ...] = ()

    @classmethod
    def parse(cls, text: str) -> "JobFile":
        """Parse a job file, raising a descriptive ``ValueError`` if it is invalid."""
        header, end_delimiter, query = text.partition(HEADER_START)[2].partition(
            HEADER_END
        )
        if not end_delimiter:
            raise ValueError("the file has no header")
        config = _parse_header(header)
        if not config.get("table_name"):
            raise ValueError("the header lacks table_name")
        wait_for = tuple(re.findall(r"\w+", str(config.get("wait_for") or "")))
        if unknown_tables := set(wait_for).difference(SCHEMAS):
            raise ValueError(
                f"the warehouse has no table {min(unknown_tables)} to wait for"
            )
        return cls(
            target=validate_table_name(
                f"{config.get('database') or DEFAULT_DATABASE}.{config['table_name']}"
            ),
            mode=WriteMode(config.get("if_exist") or WriteMode.REPLACE),
            query=TRAILING_SEMICOLON_PATTERN.sub("", query).strip(),
            wait_for=wait_for,
        )


@dataclass(frozen=True)
class FileOutcome:
    """The outcome of one job file; ``job`` is ``None`` if the file was rejected."""

    file_name: str
    job: JobFile | None
    outcome: Outcome


def run_sql_folder(
    run: Run, job_folder: str, remote: Database | None = None
) -> list[FileOutcome]:
    """Run each ``.sql`` file in a folder in name order, using the ``if_missing`` load condition.

    ``job_folder`` may also be a single job file. If ``remote`` is given, queries run on that
    warehouse in its own dialect. An invalid header or failed query is reported with its reason and
    does not stop the other files. It creates no target, so the next run retries the file.
    """
    folder = Location(run.spark, str(job_folder))
    paths = [folder / name for name in folder.names() if name.endswith(".sql")]

    def query_remote(job_file: JobFile) -> DataFrame:
        if job_file.wait_for:
            raise ValueError("wait_for works only on a warehouse that Spark reads")
        return remote.read_query(fill_in_days(job_file.query, run.run_day))

    def query_spark(job_file: JobFile) -> DataFrame:
        # Requesting a snapshot registers it as a dependency that the load waits for.
        for table in job_file.wait_for:
            run.snapshot(table)
        return session.sql(job_file.query)

    session = None if remote else QuerySession(run)
    run_query = query_remote if remote else query_spark
    return [
        _run_file(run, run_query, path)
        for path in ([folder] if folder.is_file() else paths)
    ]


def _run_file(
    run: Run, run_query: Callable[[JobFile], DataFrame], path: Location
) -> FileOutcome:
    name = path.hadoop_path.getName()
    try:
        job_file = JobFile.parse(path.read_text())
    except (ValueError, Py4JJavaError) as error:
        log.error("%s is rejected: %s", name, summarize_error(error))
        return FileOutcome(
            name, None, Outcome(Status.REJECTED, reason=summarize_error(error))
        )
    job = LoadJob(
        job_file.target,
        lambda: run_query(job_file),
        if_missing,
        job_file.mode,
        identity=name,
    )
    return FileOutcome(name, job_file, *run_jobs(run, [job]))


def _parse_header(header: str) -> dict[str, object]:
    """Parse a header into a dict. Without PyYAML, only plain ``key: value`` lines are supported."""
    if yaml is None:
        parser = configparser.RawConfigParser(
            delimiters=":", inline_comment_prefixes="#"
        )
        try:
            parser.read_string(f"[job]\n{header}")
        except configparser.Error as error:
            raise ValueError(f"the header cannot be read: {error}") from error
        return {key: value.strip("'\"") for key, value in parser["job"].items()}
    try:
        config = yaml.safe_load(header) or {}
    except yaml.YAMLError as error:
        raise ValueError(f"the header cannot be read: {error}") from error
    if not isinstance(config, dict):
        raise ValueError(
            "the header cannot be read: it is not a list of keys and values"
        )
    return config
