"""Sessionization of member tracking events using an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    hour,
    lag,
    minute,
    posexplode_outer,
    size,
    struct,
)

from tallyhouse.operators.events import validate_event_times, first_arrivals
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.plans.run import Run


def sessionize_events(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Return one row per session, splitting on gaps longer than ``timeout_minutes``.

    Guest events, duplicates and events with invalid timestamps are excluded. Events are first
    aggregated into timeout-sized buckets, since a bucket cannot span two sessions. This bounds
    each user's window partition by the time range, even for a hot key like the walk-in account.
    """
    event_time = col("event_time")
    required_columns = (
        "event_id",
        "dt",
        "event_time",
        "user_id",
        "event_type",
        "bar_code",
        "platform",
    )
    bucket = floor((60 * hour(event_time) + minute(event_time)) / timeout_minutes)
    bucket_stats = (
        filter_not_null(
            validate_event_times(first_arrivals(events.select(*required_columns))),
            "user_id",
            "event_day",
        )
        .groupBy("user_id", "event_day", bucket)
        .agg(
            F.min(struct(event_time, "event_id", "platform")).alias("opening"),
            F.max(event_time).alias("last_time"),
            count("*").alias("events"),
            collect_set(expr("if(event_type = 'Browse', bar_code, NULL)")).alias(
                "browsed"
            ),
            bool_or(expr("event_type <=> 'PaySuc'")).alias("is_paid"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("last_time")
    session_expiry = lag("last_time").over(user_window) + timedelta(
        minutes=timeout_minutes
    )
    return (
        bucket_stats.withColumn(
            "after_pause", col("opening.event_time") > session_expiry
        )
        .withColumn("visit", count_if("after_pause").over(user_window))
        .select("*", posexplode_outer("browsed").alias("place", "bar_code"))
        .groupBy("user_id", "visit")
        .agg(
            F.min("opening")["event_time"].alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.min("opening")["platform"].alias("platform"),
            F.sum(expr("if(place > 0, 0, events)")).alias("event_cnt"),
            size(collect_set("bar_code")).cast("long").alias("barcode_cnt"),
            bool_or("is_paid").alias("is_paid"),
        )
        .drop("visit")
    )


def visit_sessions(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rebuild the member sessions table, with browsing counts and a payment flag per session."""
    run = Run(spark, source, **options)
    table = run.target("visit_sessions")
    table.write(sessionize_events(run.read("track_events")))
    return table.read()
