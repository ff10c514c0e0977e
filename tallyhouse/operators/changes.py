"""Change data capture (CDC) between two snapshots of a keyed table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import find_skew

# A task sorts or hashes its whole partition of each snapshot, so row count drives its memory use.
ROWS_PER_TASK = 250_000


def estimate_num_partitions(*snapshots: DataFrame) -> int:
    """Estimate the partitions needed to compare ``snapshots`` by key with bounded rows per task."""
    cores = snapshots[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, *(math.ceil(df.count() / ROWS_PER_TASK) for df in snapshots))


def deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows for hot keys only, so that they do not skew a shuffle by key."""
    (key,) = find_skew(df, keys)
    return df.filter(~key.is_hot()).union(df.filter(key.is_hot()).distinct())


def deduplicate_rows(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Return the distinct rows of ``df``, repartitioned by ``keys`` into ``tasks`` partitions.

    ``distinct()`` would first hold all rows of a file split in memory. This deduplicates with a
    shuffle and sort by key instead, which a downstream join on the same key can reuse.
    """
    window = Window.partitionBy(*keys, *df.drop(*keys).columns).orderBy(*keys)
    partitioned = deduplicate_hot_keys(df, keys).repartition(tasks, *keys)
    return (
        partitioned.withColumn("copy", row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the inserts, updates and deletes that turn ``old`` into ``new``.

    Keys must be unique and non-null on each side. Returns ``keys``, ``action`` and the full rows
    as the structs ``old`` and ``new``, each null if the key is missing from that side.
    """
    before = old.select(*keys, struct(*new.columns).alias("old"))
    after = new.select(*keys, struct(*new.columns).alias("new"))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, list(keys), "full")
        .filter("NOT old <=> new")
        .select(*keys, action.alias("action"), "old", "new")
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the ``columns`` changed by a :func:`diff` update, sorted and comma-separated."""
    changed_names = (
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in sorted(columns)
    )
    return when(col("action") == "update", concat_ws(",", *changed_names))


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff` to ``df``. The operation is idempotent."""
    unchanged = df.join(changes, list(keys), "left_anti").select(df.columns)
    return unchanged.unionByName(changes.filter("action != 'delete'").select("new.*"))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    values = [col(f"`{column.replace('`', '``')}`") for column in columns]
    return xxhash64(*values, *map(isnull, values))


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate: ``n_rows`` and the sum of row ``hashes``."""
    hash_sum = F.sum(row_hash(columns).cast("decimal(28)"))
    return struct(count("*").alias("n_rows"), hash_sum.alias("hashes"))
