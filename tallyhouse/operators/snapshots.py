"""Snapshot filters and point-in-time joins for tables keyed by ``dt``, a ``yyyy-MM-dd`` string."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    last_day,
    lead,
    struct,
    to_date,
    trunc,
)

LOOKBACK_DAYS = 3


def snapshot(table: DataFrame, day: date) -> DataFrame:
    """Return the snapshot for ``day``."""
    return table.filter(col("dt") == day.isoformat())


def read_since(table: DataFrame, day: date) -> DataFrame:
    """Return the rows dated on or after ``day``."""
    return table.filter(col("dt") >= day.isoformat())


def find_latest_day(
    table: DataFrame,
    run_day: date,
    lookback_days: int = LOOKBACK_DAYS,
    until: date | None = None,
) -> date | None:
    """Return the latest date, up to ``until`` if given; ``None`` if over ``lookback_days`` old."""
    recent = read_since(table, run_day - timedelta(lookback_days))
    if until:
        recent = recent.filter(col("dt") <= until.isoformat())
    return recent.agg(to_date(F.max("dt"))).first()[0]


def latest_snapshot(
    table: DataFrame,
    run_day: date,
    lookback_days: int = LOOKBACK_DAYS,
    until: date | None = None,
) -> DataFrame:
    """Return the snapshot for :func:`find_latest_day`, resolved first so the scan is pruned."""
    day = find_latest_day(table, run_day, lookback_days, until)
    return snapshot(table, day) if day else table.limit(0)


def filter_month_ends(table: DataFrame) -> DataFrame:
    """Return the rows for the last calendar day of each month."""
    day = to_date("dt")
    return table.filter(day == last_day(day))


def filter_latest_in_month(table: DataFrame) -> DataFrame:
    """Return the latest available snapshot of each month.

    The dates, one per month, are collected first so that other days are pruned from the scan.
    """
    days = table.select("dt").distinct()
    latest_days = days.groupBy(trunc("dt", "month")).agg(F.max("dt").alias("dt"))
    return table.filter(col("dt").isin([row.dt for row in latest_days.collect()]))


def build_validity_periods(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive snapshots of a ``key`` with equal ``attributes`` into SCD Type 2 rows.

    Adds ``valid_from``, ``last_seen``, ``snapshot_cnt`` and the exclusive ``valid_to``, which is
    null for a key's last period. A key has one row per snapshot, which bounds its window size.
    """
    key_window = Window.partitionBy(key).orderBy("day")
    values = struct(*attributes)
    versioned = (
        snapshots.withColumn("day", to_date("dt"))
        .withColumn("changed", ~values.eqNullSafe(lag(values).over(key_window)))
        .withColumn("period", count_if("changed").over(key_window))
    )
    periods = versioned.groupBy(key, "period", *attributes).agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("last_seen"),
        count("*").alias("snapshot_cnt"),
    )
    valid_to = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return periods.select(
        key,
        "valid_from",
        valid_to.alias("valid_to"),
        "last_seen",
        *attributes,
        "snapshot_cnt"
    )


def join_on_day(
    df: DataFrame, snapshots: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row on ``key`` to the snapshot whose date equals ``date_col``."""
    dated_snapshots = snapshots.withColumn(date_col, to_date("dt")).drop("dt")
    return df.join(dated_snapshots, [key, date_col], "left")


def join_as_of(
    df: DataFrame, snapshots: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to the latest snapshot of its ``key`` on or before ``date_col``.

    Both sides are unioned and sorted by date per key, so no row fans out to multiple snapshots.
    Aggregate ``df`` by key and date first, so that the number of days bounds the window size.
    """
    attributes = [column for column in snapshots.columns if column not in (key, "dt")]
    states = snapshots.select(
        key, to_date("dt").alias(date_col), struct(*attributes).alias("state")
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, col("state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(states, allowMissingColumns=True)
        .withColumn("newest", last("state", ignorenulls=True).over(as_of_window))
        .filter(col("state").isNull())
        .select(*df.columns, "newest.*")
    )
