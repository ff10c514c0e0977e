"""Run one corpus job and write its report: ``python -m tallyhouse.llm JOB SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm.jobs import JOBS
from tallyhouse.llm.workspace import temporary_results
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run a corpus job."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", help="the folder with the corpus's tables")
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with temporary_results(spark):
        JOBS[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
