"""Detect and repair daily partitions where a seemingly fresh replica differs from its source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.changes import checksum
from tallyhouse.operators.rollups import merge_summaries, union_all
from tallyhouse.plans.backfill import record_dropped_days
from tallyhouse.plans.run import Run
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def count_unmatched_rows(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count a replica's ``missing_rows`` and ``extra_rows`` per ``dt``, including duplicates."""
    row_struct = struct(*source.columns).alias("row")
    combined_df = union_all(
        source.select("dt", row_struct, lit(1).alias("lack")),
        replica.select("dt", row_struct, lit(-1).alias("lack")),
    )
    return (
        combined_df.groupBy("dt", "row")
        .agg(F.sum("lack").alias("lack"))
        .groupBy("dt")
        .agg(
            expr("sum(greatest(lack, 0)) AS missing_rows"),
            expr("sum(greatest(-lack, 0)) AS extra_rows"),
        )
    )


def reconcile_partitions(source: DataFrame, replica: PartitionedTable) -> DataFrame:
    """Reload or drop ``replica`` partitions that differ from ``source``, and report on every day.

    Partitions are first compared by checksum, which avoids shuffling rows. Only mismatched ones are
    compared row by row and rewritten, so nothing is written to a replica that is already in sync.
    """
    replica.create(like=source)
    checksum_dfs = (
        df.groupBy("dt").agg(checksum(source.columns).alias(side))
        for side, df in {"source": source, "copy": replica.read()}.items()
    )
    daily_checksums = materialize(merge_summaries(["dt"], *checksum_dfs), "checksums")
    mismatched_days = get_partition_values(
        daily_checksums.filter("NOT source <=> copy"), "dt"
    )
    expected_df = source.filter(col("dt").isin(mismatched_days))
    unmatched_counts = materialize(
        count_unmatched_rows(expected_df, replica.read(mismatched_days)), "unmatched"
    )
    if mismatched_days:
        log.warning("%s differs on %s", replica.folder.path, ", ".join(mismatched_days))
        record_dropped_days(
            replica,
            get_partition_values(daily_checksums.filter("source IS NULL"), "dt"),
        )
        replica.replace_partitions(expected_df, mismatched_days)

    repaired_counts = (
        replica.read(mismatched_days)
        .groupBy("dt")
        .agg(count("*").alias("repaired_rows"))
    )
    action = expr(
        "if(source = copy, 'kept', if(source IS NULL, 'dropped', 'reloaded'))"
    )
    return merge_summaries(
        ["dt"],
        daily_checksums,
        unmatched_counts,
        materialize(repaired_counts, "repaired"),
    ).select(
        "dt",
        zero_if_null("source.n_rows").alias("source_rows"),
        zero_if_null("copy.n_rows").alias("copy_rows"),
        zero_if_null("missing_rows").alias("missing_rows"),
        zero_if_null("extra_rows").alias("extra_rows"),
        action.alias("action"),
        zero_if_null(expr("if(source = copy, copy.n_rows, repaired_rows)")).alias(
            "final_rows"
        ),
    )


def event_reconcile(spark: SparkSession, source: str, **options) -> DataFrame:
    """Repair the partitions of the tracking events replica that differ from the warehouse."""
    run = Run(spark, source, **options)
    return reconcile_partitions(
        run.read("track_events"), run.partitioned_table("track_events", "dt")
    )
