"""Time series with one row per key and period, where periods are day or month numbers.

Windows are partitioned by key, so their size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.periods import day_number


def build_date_spine(
    spark: SparkSession, column: str, start: date, end: date
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    day_numbers = spark.range(day_number(start), day_number(end) + 1, numPartitions=1)
    return day_numbers.select(date_from_unix_date(col("id").cast("int")).alias(column))


def running_total(
    value: Column | str, keys: Sequence[Column | str], period_col: str
) -> Column:
    """Return the cumulative sum of ``value`` per key, through the current period."""
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(period_col))


def explode_periods(start: Column, end: Column) -> Column:
    """Generate one row per period from ``start`` to ``end``, inclusive; none if ``end < start``."""
    return explode(when(start <= end, sequence(start, end)))


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    end: int,
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Fill in each key's missing periods from its first through ``end``, and drop later periods.

    In added rows, the columns in ``zeros`` are set to 0 and the others are forward-filled.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    filled = (
        series.withColumn("until", least(next_period - 1, lit(end)))
        .withColumnRenamed(period_col, "observed")
        .withColumn(period_col, explode_periods(col("observed"), col("until")))
    )
    is_gap = col(period_col) > col("observed")
    return filled.withColumns(
        {column: when(is_gap, 0).otherwise(col(column)) for column in zeros}
    ).select(series.columns)
