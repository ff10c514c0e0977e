"""Streaming jobs for tracking events. Events can arrive months late, so no watermark is used."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    to_date,
)

from tallyhouse.functions.codes import ALL
from tallyhouse.functions.periods import (
    REPORT_START_DATE,
    is_on_or_after,
    truncate_to_hour,
    month_label,
    to_month_number,
)
from tallyhouse.operators.events import validate_event_times, first_arrivals
from tallyhouse.operators.lines import (
    filter_by_source,
    filter_not_null,
    resolve_brand_id,
)
from tallyhouse.operators.rollups import merge_summaries, union_all, add_total_rows
from tallyhouse.plans.run import Run
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values
from tallyhouse.sources.scratch import store, temporary_folder
from tallyhouse.streaming.runner import catch_up
from tallyhouse.streaming.upserts import MergeOnReadTable, id_range

log = logging.getLogger(__name__)


def get_goods_page_visits(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Return deduplicated goods page visits with their brand, user, event ID, hour and day."""
    visits = filter_not_null(filter_by_source(events, "goods"), "brand_id")
    visits = resolve_brand_id(
        visits.filter(is_on_or_after("event_time", REPORT_START_DATE)), brands
    )
    time_columns = truncate_to_hour("event_time").alias("hour_start"), to_date(
        "event_time"
    ).alias("event_day")
    return visits.select("brand_id", "user_id", "event_id", *time_columns).distinct()


def count_hourly_visitors(visits: DataFrame) -> DataFrame:
    """Count distinct visitors and events by hour and brand (0 for all), and add a month column."""
    return (
        add_total_rows(visits, "brand_id", ALL)
        .groupBy("hour_start", "brand_id")
        .agg(
            count_distinct("user_id").alias("uv"),
            count_distinct("event_id").alias("event_cnt"),
        )
        .withColumn("month", month_label(to_month_number("hour_start")))
    )


def update_hourly_counts(
    visits: DataFrame, visits_table: MergeOnReadTable, counts_table: MergeOnReadTable
) -> None:
    """Recompute the counts for the hours present in ``visits``, then store the new visits.

    Only the affected day partitions are read. Visits are written last, so a replayed batch
    writes the same counts.
    """
    with temporary_folder(visits.sparkSession, "visits") as staging_dir:
        visits = store(visits, staging_dir)
        days = visits_table.partitions_of(visits)
        # Safe to broadcast: at most 24 rows per affected day.
        hours = broadcast(visits.select("hour_start").distinct())
        existing_visits = visits_table.table.read(days).join(
            hours, "hour_start", "left_semi"
        )
        months = {day[: len("yyyy-MM")] for day in days}
        counts_table.add(
            count_hourly_visitors(union_all(visits, existing_visits)), months
        )
        visits_table.add(visits.subtract(existing_visits.select(visits.columns)), days)


@dataclass(frozen=True)
class EventStore:
    """Events partitioned by day, a quarantine by reason, and a narrow index of both by ID range."""

    target: PartitionedTable
    quarantine: PartitionedTable
    index: MergeOnReadTable

    def open(self, like: DataFrame) -> None:
        """Initialize the tables from the schema of ``like``, rebuilding the index if missing."""
        self.target.create(validate_event_times(like).drop("reason"))
        self.quarantine.create(validate_event_times(like).drop("event_day"))
        if not self.index.table.exists() and self.target.partitions():
            existing_events = union_all(self.target.read(), self.quarantine.read())
            self.index.table.overwrite(_build_index_entries(existing_events))
        self.index.open(_build_index_entries(validate_event_times(like)))

    def land(self, batch_df: DataFrame) -> None:
        """Deduplicate events by earliest arrival and write them to the target or the quarantine.

        New events are appended, and duplicates of indexed events are dropped. A partition is only
        rewritten in the rare case that an earlier arrival supersedes one of its events.
        """
        id_ranges = self.index.partitions_of(batch_df.select(id_range("event_id")))
        index_df = self.index.read(id_ranges).select(
            "event_id", struct("*").alias("known")
        )
        incoming = validate_event_times(first_arrivals(batch_df)).join(
            index_df, "event_id", "left"
        )
        # The index is written last, so an interrupted batch may have already stored its events.
        in_progress_marker = self.index.table.folder / "_under_way.json"
        is_replay = bool(in_progress_marker.read_note())

        with temporary_folder(batch_df.sparkSession, "events") as staging_dir:
            upserts = store(
                incoming.filter("known IS NULL OR dt < known.dt"), staging_dir
            )
            superseded = filter_not_null(upserts, "known").select("known.*")
            in_progress_marker.write_note(ranges=id_ranges)
            for table, other in (
                (self.target, self.quarantine),
                (self.quarantine, self.target),
            ):
                table.recover()
                partitions = get_partition_values(superseded, table.column)
                table.rewrite_partitions(
                    _exclude_events(table.read(partitions), superseded), partitions
                )
                inserts = filter_not_null(upserts, table.column).drop(
                    "known", other.column
                )
                if is_replay:
                    inserts = _exclude_events(
                        inserts, table.read(get_partition_values(inserts, table.column))
                    )
                table.append(inserts)
            self.index.add(_build_index_entries(upserts), id_ranges)
            in_progress_marker.write_note()


def stream_hourly_uv(
    spark: SparkSession, source: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Incrementally update hourly unique visitor counts by brand from newly arrived events.

    Processing is deferred until yesterday's brand snapshot exists, to avoid unresolved brands.
    """
    run = Run(spark, source, **options)
    events = run.warehouse.stream("track_events", files_per_batch)
    brands = run.snapshot("brand_dim")
    visits_table = MergeOnReadTable(
        run.partitioned_table("hourly_visits", "event_day"), lambda df: df.distinct()
    )
    # Counts never decrease, so the maximum for each hour and brand is the latest value.
    counts_table = MergeOnReadTable(
        run.partitioned_table("hourly_uv", "month"),
        lambda df: merge_summaries(["hour_start", "brand_id", "month"], df).select(
            df.columns
        ),
    )
    empty_visits = get_goods_page_visits(
        run.read("track_events").limit(0), brands.limit(0)
    )
    visits_table.open(like=empty_visits)
    counts_table.open(like=count_hourly_visitors(empty_visits))

    def upsert_batch(batch_df: DataFrame) -> None:
        update_hourly_counts(
            get_goods_page_visits(batch_df, brands), visits_table, counts_table
        )

    if brands.isEmpty():
        log.warning("hourly_uv: waiting for brand_dim of %s", run.yesterday)
    else:
        catch_up(run, "hourly_visits", events, upsert_batch)
    return counts_table.read().drop("month")


def stream_event_ingest(
    spark: SparkSession, source: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Ingest new events by event day, quarantine those with invalid timestamps, and return counts.

    The counts cover all stored events; quarantined events appear under a null ``event_day``.
    """
    run = Run(spark, source, **options)
    events = run.warehouse.stream("track_events", files_per_batch)
    event_store = EventStore(
        run.partitioned_table("events", "event_day"),
        run.partitioned_table("events_quarantine", "reason"),
        MergeOnReadTable(
            run.partitioned_table("event_ids", "id_range"), first_arrivals
        ),
    )
    event_store.open(like=events)

    catch_up(run, "events", events, event_store.land)
    return (
        union_all(event_store.target.read(), event_store.quarantine.read())
        .groupBy("src", "event_day")
        .agg(
            count("*").alias("event_cnt"),
            count_if(to_date("dt") > col("event_day")).alias("late_cnt"),
            count_distinct("user_id").alias("user_cnt"),
        )
    )


def _build_index_entries(events: DataFrame) -> DataFrame:
    return events.select("event_id", "dt", "event_day", "reason", id_range("event_id"))


def _exclude_events(events: DataFrame, excluded_events: DataFrame) -> DataFrame:
    return events.join(excluded_events, ["event_id", "dt"], "left_anti").select(
        events.columns
    )
