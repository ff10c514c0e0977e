"""Load conditions that decide whether a target needs loading. They never modify the target."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, when

from tallyhouse.operators.rollups import union_all
from tallyhouse.plans.run import Run
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Predicate that returns True if a run should load the target.
LoadCondition = Callable[[Run, Table], bool]


def always(run: Run, target: Table) -> bool:
    """Load unconditionally on every run."""
    return True


def if_missing(run: Run, target: Table) -> bool:
    """Load only if the target is missing, unless the run sets ``refresh`` or ``advance``."""
    return run.refresh or (
        if_behind(run, target) if run.advance else not target.exists()
    )


def if_behind(run: Run, target: Table) -> bool:
    """Load a report if it is missing or was built from snapshots older than yesterday's.

    Unlike :func:`if_stale`, this needs no ``dt`` in the target, and an empty report can be fresh.
    """
    snapshot_date = _build_marker_path(run, target).read_note().get("day")
    if not (snapshot_date and target.exists()):
        return True
    days_missing = max((run.yesterday - date.fromisoformat(snapshot_date)).days, 0)
    log.info(
        "%s reaches %s; days missing: %s", target.name, snapshot_date, days_missing
    )
    return days_missing > 0


def record_build(run: Run, target: Table) -> None:
    """Record for :func:`if_behind` that the target was built from yesterday's snapshots."""
    _build_marker_path(run, target).write_note(day=run.yesterday.isoformat())


def if_stale(run: Run, target: Table) -> bool:
    """Load if the target is missing or empty, or its latest ``dt`` is before yesterday.

    A target with newer data is skipped, so a late run cannot roll it back.
    """
    if not target.exists():
        return True
    state = check_freshness(
        run.spark, {target.name: target.greatest("dt")}, run.yesterday
    ).first()
    log.info(
        "%s reaches %s; days missing: %s", target.name, state.max_dt, state.days_missing
    )
    return state.action == "load"


def check_freshness(
    spark: SparkSession, targets: Mapping[str, DataFrame | None], day: date
) -> DataFrame:
    """Return how many days each target's latest ``dt`` lags ``day``, and whether to load it.

    A ``None`` value in ``targets`` means that the target does not exist.
    """
    empty_df = spark.range(0).select(lit(None).alias("dt"))
    target_states = (
        (empty_df if df is None else df).agg(
            lit(name).alias("target"),
            lit(df is not None).alias("target_exists"),
            F.max(to_date("dt")).alias("last_day"),
        )
        for name, df in targets.items()
    )
    lag_days = datediff(lit(day), "last_day")
    return union_all(*target_states).select(
        "target",
        "target_exists",
        col("last_day").cast("string").alias("max_dt"),
        when(lag_days < 0, 0).otherwise(lag_days).alias("days_missing"),
        when(lag_days <= 0, "skip").otherwise("load").alias("action"),
    )


def _build_marker_path(run: Run, target: Table) -> Location:
    return run.folder / "built" / f"{target.name.rpartition('/')[2]}.json"
