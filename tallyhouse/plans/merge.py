"""Merge a newer order snapshot into stored tables, rewriting only changed month partitions."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, explode, expr, lit

from tallyhouse.functions.measures import money_sum_or_zero
from tallyhouse.functions.periods import month_label, to_month_number
from tallyhouse.operators.changes import (
    changed_columns,
    diff,
    apply_changes,
    row_hash,
    estimate_num_partitions,
    deduplicate_rows,
    deduplicate_hot_keys,
)
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import union_all
from tallyhouse.plans.run import Run
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values
from tallyhouse.sources.scratch import materialize


class MergeMismatchError(RuntimeError):
    """Raised when a table does not exactly match its source after a merge."""


def merge_into(
    table: PartitionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Sync ``table`` to ``source_df`` with inserts, updates and deletes, and return the changes.

    ``source_df`` must be unique on ``keys``. Unchanged partitions are not rewritten, so repeating
    a merge writes nothing, and an interrupted merge is completed by the next one.
    See :func:`~tallyhouse.operators.changes.diff` for the output schema.

    The joins use ``num_partitions`` partitions, estimated by default by counting both sides.
    """
    target_df = table.read()
    num_partitions = num_partitions or estimate_num_partitions(target_df, source_df)

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys)

    changes = materialize(
        diff(repartition_by_key(target_df), repartition_by_key(source_df), keys),
        "changes",
    )
    partition_col = explode(array(f"old.{table.column}", f"new.{table.column}"))
    changed_partitions = get_partition_values(
        changes.select(partition_col.alias("place")), "place"
    )
    # Repartition even if the changes are broadcast, or one write task would get a whole file split.
    merged_df = apply_changes(
        repartition_by_key(table.read(changed_partitions)),
        repartition_by_key(changes),
        keys,
    )
    table.replace_partitions(merged_df, changed_partitions)
    return changes


def validate_merge(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise :class:`MergeMismatchError` unless the target has exactly the source rows, once each.

    Only the keys and a 64-bit hash of each row are shuffled.
    """
    hash_col = row_hash(source_df.columns).alias("row_hash")
    combined_df = union_all(
        target_df.select(*keys, hash_col, lit(True).alias("is_stored")),
        deduplicate_hot_keys(source_df, keys).select(
            *keys, hash_col, lit(False).alias("is_stored")
        ),
    ).repartition(estimate_num_partitions(target_df, source_df), *keys)
    is_match = expr(
        "count_if(is_stored) = 1 AND count(*) > 1 AND min(row_hash) = max(row_hash)"
    )
    mismatch_count = (
        combined_df.groupBy(*keys)
        .agg(is_match.alias("is_right"))
        .filter("NOT is_right")
        .count()
    )
    if mismatch_count:
        raise MergeMismatchError(
            f"{mismatch_count} keys are missing, repeated, surplus or different"
        )


def prepare_order_lines(order_goods: DataFrame) -> DataFrame:
    """Drop ``dt`` from an order snapshot and add the ``created_month`` partition column."""
    return order_goods.drop("dt").withColumn(
        "created_month", month_label(to_month_number("created_at"))
    )


def brand_months(sales: DataFrame) -> DataFrame:
    """Aggregate GMV, distinct buyers and distinct orders by brand and month."""
    return (
        filter_not_null(sales, "brand_id")
        .groupBy(to_month_number("created_at").alias("stat_date"), "brand_id")
        .agg(
            money_sum_or_zero("gmv").alias("gmv"),
            count_distinct("user_id").alias("buyer_cnt"),
            count_distinct("order_id").alias("order_cnt"),
        )
        .withColumn("stat_date", month_label(col("stat_date")))
    )


def order_snapshot_merge(spark: SparkSession, source: str, **options) -> DataFrame:
    """Merge yesterday's snapshot into the order lines table and return the change log.

    A missing table is initialized from the last month-end snapshot. After the merge, the table is
    validated against yesterday's snapshot.
    """
    run = Run(spark, source, **options)
    table = run.partitioned_table("order_lines", "created_month")
    keys = ["order_goods_id"]
    baseline_df = (
        table.read()
        if table.exists()
        else run.snapshot("order_goods", run.last_month_end)
    )
    num_partitions = estimate_num_partitions(baseline_df, run.snapshot("order_goods"))

    def read_order_lines(day: date) -> DataFrame:
        return prepare_order_lines(
            deduplicate_rows(run.snapshot("order_goods", day), keys, num_partitions)
        )

    changes = _merge_latest_snapshot(run, table, keys, read_order_lines, num_partitions)
    validate_merge(table.read(), prepare_order_lines(run.snapshot("order_goods")), keys)
    return changes.select(
        "order_goods_id",
        "action",
        changed_columns(run.read("order_goods").drop("dt").columns).alias(
            "changed_columns"
        ),
        col("old.gmv").alias("old_gmv"),
        col("new.gmv").alias("new_gmv"),
    )


def report_restatement(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the monthly brand report and return the published metrics that changed.

    Late-arriving, corrected or deleted order lines can change closed months. A missing report is
    initialized from the last month-end snapshot.
    """
    run = Run(spark, source, **options)
    table = run.partitioned_table("brand_months", "stat_date")
    keys = ["stat_date", "brand_id"]
    changes = _merge_latest_snapshot(
        run, table, keys, lambda day: brand_months(run.sales(day))
    )
    metric_cols = (
        col(f"{side}.{metric}").alias(f"{side}_{metric}")
        for metric in ("gmv", "buyer_cnt", "order_cnt")
        for side in ("old", "new")
    )
    return changes.select(*keys, "action", *metric_cols)


def _merge_latest_snapshot(
    run: Run,
    table: PartitionedTable,
    keys: Sequence[str],
    build_source: Callable[[date], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    if not table.exists():
        table.overwrite(build_source(run.last_month_end))
    elif run.snapshot("order_goods").isEmpty():
        # Merging a snapshot that has not arrived would delete every row of a live table.
        raise LookupError(f"order_goods has no snapshot of {run.yesterday}")
    return merge_into(table, build_source(run.yesterday), keys, num_partitions)
