"""Date arithmetic.

Timestamps are timezone-naive and in the shop's local time. All calculations are date-based, so
results do not depend on the session time zone. Periods are shifted and counted as integers:
a *month number* is ``12 * year + month - 1``, and a *day number* is days since 1970-01-01.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_format,
    dayofmonth,
    hour,
    lit,
    lpad,
    make_dt_interval,
    to_date,
    unix_date,
    weekday,
    weekofyear,
)

ONE_DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)

# Start date for most reports.
REPORT_START_DATE = date(2020, 1, 1)


def month_number(day: date) -> int:
    """Return the month number for ``day``."""
    return 12 * day.year + day.month - 1


def day_number(day: date) -> int:
    """Return ``day`` as days since the Unix epoch."""
    return (day - EPOCH).days


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(month_number(day) + month_offset, 12)
    return date(year, month + 1, 1)


def year_start(day: date) -> date:
    """Return the first day of the year containing ``day``."""
    return date(day.year, 1, 1)


def to_month_number(time_col: Column | str) -> Column:
    """Convert a date or timestamp to a month number."""
    return F.year(time_col) * 12 + F.month(time_col) - 1


def to_day_number(time_col: Column | str) -> Column:
    """Convert a date or timestamp to a day number."""
    return unix_date(to_date(time_col))


def month_number_to_date(month: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return add_months(lit(EPOCH), month - month_number(EPOCH))


def month_label(month: Column) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return date_format(month_number_to_date(month), "yyyy-MM")


def iso_week_label(day: Column) -> Column:
    """Format a date as an ISO week, e.g. ``2020-W53``. The week's Thursday determines the year."""
    thursday = date_add(day, 3 - weekday(day))
    week = lpad(weekofyear(day).cast("string"), 2, "0")
    return concat(F.year(thursday).cast("string"), lit("-W"), week)


def truncate_to_hour(time_col: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def is_on_or_after(column: str, start_date: date) -> Column:
    """Check whether a timestamp falls on or after ``start_date``."""
    return col(column) >= start_of_day(start_date)


def is_on_or_before(column: str, end_date: date) -> Column:
    """Check whether a timestamp falls on or before ``end_date``."""
    return col(column) < start_of_day(end_date + ONE_DAY)


def is_in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls between ``start_date`` and ``end_date``, inclusive."""
    return is_on_or_after(column, start_date) & is_on_or_before(column, end_date)


def is_before_calendar_day(column: str, day: date) -> Column:
    """Check whether a timestamp falls before the month and day of ``day``, ignoring the year."""
    return F.month(column) * 100 + dayofmonth(column) < day.month * 100 + day.day
