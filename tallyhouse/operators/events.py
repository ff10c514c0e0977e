"""Deduplication and timestamp validation for tracking events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct, to_date, when

# An earlier timestamp indicates an incorrect device clock.
MIN_EVENT_DATE = date(2019, 1, 1)


def first_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the row with the earliest arrival date."""
    first_event = min_by(struct(*events.columns), "dt").alias("event")
    return events.groupBy("event_id").agg(first_event).select("event.*")


def validate_event_times(events: DataFrame) -> DataFrame:
    """Add ``event_day`` for valid timestamps and a rejection ``reason`` for invalid ones."""
    day = to_date("event_time")
    reason = (
        when(day.isNull(), "no_clock")
        .when(day < MIN_EVENT_DATE, "clock_too_early")
        .when(day > to_date("dt"), "clock_after_arrival")
    )
    return events.withColumns(
        {"event_day": when(reason.isNull(), day), "reason": reason}
    )
