"""Command-line interface. Exits with code 1 if any job fails, so the scheduler can detect it."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.plans.csv_exchange import import_csv
from tallyhouse.plans.jobs import Status, append_change_log
from tallyhouse.plans.policy import Policy
from tallyhouse.plans.refresh import get_business_date
from tallyhouse.plans.run import Run
from tallyhouse.plans.sql_folder import run_sql_folder
from tallyhouse.plans.transfer import database_transfer
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.metastore import CatalogDatabase
from tallyhouse.sources.tables import WriteMode
from tallyhouse.sources.warehouse import CATALOG_PREFIX

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(map(_summary, catalog.JOBS.values())))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    return 0 if args.action(spark, args) else 1


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    add_arg = common.add_argument
    add_arg(
        "--source", required=True, help="the warehouse: a folder, or catalog:<database>"
    )
    add_arg(
        "--output", required=True, help="the folder for tables, exports and progress"
    )
    add_arg("--run-day", type=date.fromisoformat, help="default: the day of --fired-at")
    add_arg(
        "--fired-at",
        type=datetime.fromisoformat,
        help="a time with its offset; default: now",
    )
    add_arg(
        "--time-zone",
        help="the shop's, such as Australia/Sydney; default: this machine's",
    )
    add_arg(
        "--database",
        help="load into catalog:<database>, or a JDBC database of the settings",
    )
    add_arg(
        "--refresh", action="store_true", help="also load targets that exist already"
    )
    add_arg(
        "--advance",
        action="store_true",
        help="also load targets built from an earlier day",
    )
    add_arg(
        "--back-dated", action="store_true", help="use no snapshot from after yesterday"
    )
    add_arg(
        "--byte-order-mark", action="store_true", help="mark exported files as UTF-8"
    )
    add_arg(
        "--policy",
        type=_policy,
        default=Policy(),
        help="a TOML file of business values",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="skip the tasks already finished for this day",
    )
    add_arg("--master", help="the Spark master, unless spark-submit sets it")
    add_arg("--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE")

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run the shop's Spark jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run_cmd = commands.add_parser("run", parents=[common], help="run the named jobs")
    run_cmd.add_argument("jobs", nargs="+", choices=catalog.JOBS, metavar="JOB")
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="for streams; default: all that wait"
    )
    run_cmd.add_argument(
        "--training-periods", type=int, help="for repurchase_propensity"
    )
    run_cmd.set_defaults(action=_run_named)

    daily_cmd = commands.add_parser(
        "daily", parents=[common], help="bring the load jobs up to date"
    )
    daily_cmd.set_defaults(action=_run_daily)

    sql_cmd = commands.add_parser(
        "sql-folder", parents=[common], help="run a folder of SQL jobs"
    )
    sql_cmd.add_argument("folder", help="a folder of job files, or one of them")
    sql_cmd.add_argument(
        "--remote", action="store_true", help="--source is a database to ask"
    )
    sql_cmd.set_defaults(action=_run_sql_folder)

    csv_cmd = commands.add_parser(
        "import-csv", parents=[common], help="import the files in --source"
    )
    csv_cmd.add_argument("target")
    csv_cmd.add_argument(
        "--schema", required=True, help="such as 'bar_code string, units int'"
    )
    csv_cmd.add_argument("--crlf", action="store_true", help="the lines end in CR LF")
    csv_cmd.set_defaults(action=_import_csv)

    transfer_cmd = commands.add_parser(
        "transfer",
        parents=[common],
        help="load a query on the database named by --source",
    )
    transfer_cmd.add_argument("target")
    transfer_cmd.add_argument("--query", required=True)
    transfer_cmd.add_argument("--split-by", help="an integer or date result column")
    transfer_cmd.add_argument(
        "--mode", type=WriteMode, choices=WriteMode, default=WriteMode.REPLACE
    )
    transfer_cmd.set_defaults(action=_transfer)
    return parser


def _summary(job: catalog.Job) -> str:
    return f"{job.__name__:<28} {inspect.getdoc(job).splitlines()[0]}"


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _policy(path: str) -> Policy:
    try:
        return Policy.of(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_run_day(args: argparse.Namespace) -> date:
    fired_at = (args.fired_at or datetime.now()).astimezone()
    return args.run_day or (
        get_business_date(fired_at, args.time_zone)
        if args.time_zone
        else fired_at.date()
    )


def _database(spark: SparkSession, name: str) -> Database | CatalogDatabase:
    if name.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, name.removeprefix(CATALOG_PREFIX))
    return Database.from_settings(spark, name)


def _options(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    return {
        "run_day": _resolve_run_day(args),
        "output": args.output,
        "database": _database(spark, args.database) if args.database else None,
        "refresh": args.refresh,
        "advance": args.advance,
        "resume": args.resume,
        "back_dated": args.back_dated,
        "byte_order_mark": args.byte_order_mark,
        "policy": args.policy,
    }


def _get_job_options(job: catalog.Job, args: argparse.Namespace) -> dict[str, Any]:
    options = {
        name: getattr(args, name, None)
        for name in ("files_per_batch", "training_periods")
    }
    return {
        name: options[name]
        for name in inspect.signature(job).parameters
        if options.get(name)
    }


def _save_analysis(run: Run, name: str, analysis_fn: Callable[[], DataFrame]) -> None:
    result_df, missing_inputs = run.build(analysis_fn)
    if missing_inputs:
        log.warning("%s: waiting for %s", name, ", ".join(missing_inputs))
    else:
        run.target(name).write(result_df)


def _run_jobs(
    spark: SparkSession,
    args: argparse.Namespace,
    jobs: Iterable[catalog.Job],
    **overrides,
) -> bool:
    options = _options(spark, args) | overrides | {"snapshots_read": set()}
    failed_jobs = []
    run = Run(spark, args.source, **options)
    for job in jobs:
        try:
            run_job = partial(
                job, spark, args.source, **_get_job_options(job, args), **options
            )
            if job in catalog.ANALYSIS_JOBS:
                _save_analysis(run, job.__name__, run_job)
            elif job in catalog.CHANGE_LOG_JOBS:
                append_change_log(run, job.__name__, run_job())
            else:
                run_job()
            log.info("%s: done", job.__name__)
        except Exception:
            log.exception("%s failed", job.__name__)
            failed_jobs.append(job.__name__)
    if failed_jobs:
        log.error("failed jobs: %s", ", ".join(failed_jobs))
    return not failed_jobs


def _run_named(spark: SparkSession, args: argparse.Namespace) -> bool:
    return _run_jobs(spark, args, map(catalog.JOBS.get, args.jobs))


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    return _run_jobs(spark, args, catalog.DAILY, advance=True, resume=True)


def _run_sql_folder(spark: SparkSession, args: argparse.Namespace) -> bool:
    remote_db = Database.from_settings(spark, args.source) if args.remote else None
    results = run_sql_folder(
        Run(spark, args.source, **_options(spark, args)), args.folder, remote_db
    )
    for result in results:
        print(
            result.file_name,
            result.outcome.status,
            result.outcome.reason or "",
            sep="\t",
        )
    return not any(
        result.outcome.status in (Status.FAILED, Status.REJECTED) for result in results
    )


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> bool:
    run = Run(spark, args.source, **_options(spark, args))
    target = run.target(args.target)
    quarantine = run.parquet_table(f"{args.target}_quarantine")
    import_csv(
        spark,
        args.source,
        args.schema,
        target,
        quarantine,
        "\r\n" if args.crlf else "\n",
    )
    log.info("%s: loaded; rows set aside: %d", args.target, quarantine.read().count())
    return True


def _transfer(spark: SparkSession, args: argparse.Namespace) -> bool:
    transfer_args = (args.query, args.split_by, args.target, args.mode)
    database_transfer(spark, args.source, *transfer_args, **_options(spark, args))
    return True
