"""Sums and ratios that follow the reporting rules for nulls and division by zero.

Monetary amounts use decimals, so totals are exact and independent of summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum a monetary amount, returning null if all values are null."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum a monetary amount, returning 0 if all values are null."""
    return total(amount).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return zero_if_null(F.sum(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is null or 0."""
    dividend, divisor = (
        col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def positive_or_null(column: str) -> Column:
    """Return the column value if it is positive, otherwise null."""
    return when(col(column) > 0, col(column))
