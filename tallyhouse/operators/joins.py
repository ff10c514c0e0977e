"""Many-to-one joins on skewed keys, where a value such as the walk-in account dominates."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from tallyhouse.functions.measures import total
from tallyhouse.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# Only the most frequent keys are salted. Any other has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000
# Salt buckets are sized so that this many add up to the average number of rows per task.
SALT_BUCKETS_PER_TASK = 16


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the dimension's measured size is small, or else a sort-merge join.

    Spark's own estimate covers all snapshots of the dimension, and by the time it knows the
    actual size it has already started shuffling the fact table.
    """
    return table.hint("broadcast" if _is_broadcastable(table) else "merge")


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension on ``keys`` using null-safe equality.

    A small dimension is broadcast. A larger one uses a shuffle join, in which fact rows with hot
    keys, such as the best seller, are salted by ``row_id``.
    """
    if _is_broadcastable(table):
        return SkewedKey(keys, hot={}).lookup(rows, broadcast(table), how)
    (join_key,) = find_skew(rows, keys)
    return join_key.lookup(with_row_hash(rows, row_id), table.hint("merge"), how).drop(
        "row_hash"
    )


def with_row_hash(rows: DataFrame, row_id: str) -> DataFrame:
    """Add ``row_hash``, which :meth:`SkewedKey.lookup` uses to salt hot keys.

    For rows read directly from Parquet, the hash includes the row index within the file to
    distinguish duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    try:
        row_index = rows.metadataColumn("_metadata")["row_index"]
        return rows.withColumn("row_hash", F.hash(row_id, row_index))
    except AnalysisException:
        return rows.withColumn("row_hash", F.hash(row_id))


@dataclass(frozen=True)
class SkewedKey:
    """Join key columns and a mapping from each hot value's hash to its number of salt buckets."""

    columns: Sequence[str]
    hot: Mapping[int, int]

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``table``, which has few rows per key, using null-safe equality.

        Rows with a hot key are assigned to salt buckets by ``row_hash``, and the matching rows of
        ``table`` are replicated to each bucket. ``how`` is ``inner``, ``left`` or ``left_semi``.
        """
        keys = list(self.columns)
        if self.hot:
            num_buckets = self._slices()
            rows = rows.withColumn("salt", pmod("row_hash", num_buckets))
            table = table.withColumn("salt", explode(sequence(lit(0), num_buckets - 1)))
            keys.append("salt")
        key_aliases = {key: f"table_{key}" for key in keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        joined = rows.join(table.withColumnsRenamed(key_aliases), join_condition, how)
        return joined.drop("salt", *key_aliases.values())

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._slices() > 1 if self.hot else lit(False)

    def window(self, spread_by: str) -> list[Column]:
        """Return window partition columns: the key, plus a salt from ``spread_by`` for hot keys."""
        salt = [pmod(F.hash(spread_by), self._slices())] if self.hot else []
        return [*map(col, self.columns), *salt]

    def with_greatest(self, rows: DataFrame, column: str, spread_by: str) -> DataFrame:
        """Add ``greatest``, the maximum of ``column`` per key."""
        window_max = F.max(column).over(Window.partitionBy(*self.window(spread_by)))
        if not self.hot:
            return rows.withColumn("greatest", window_max)
        # A salted window covers only one bucket, so aggregate the few hot keys separately.
        hot_key_max = (
            rows.filter(self.is_hot())
            .groupBy(*self.columns)
            .agg(F.max(column).alias("all"))
        )
        joined = SkewedKey(self.columns, hot={}).lookup(
            rows, broadcast(hot_key_max), "left"
        )
        return joined.withColumn("greatest", coalesce("all", window_max)).drop("all")

    def _slices(self) -> Column:
        hash_expr = _key_hash(self.columns)
        hot_hashes = ", ".join(f"{value}L" for value in self.hot)
        map_entries = ", ".join(
            f"{value}L, {num_buckets}" for value, num_buckets in self.hot.items()
        )
        # Map lookups are linear scans, so rule out non-hot keys with a set membership test first.
        return expr(
            f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
        )


def find_skew(
    rows: DataFrame, *keys: Sequence[str], min_rows: int = 10_000
) -> list[SkewedKey]:
    """Find the hot values of each of ``keys``, in one pass over ``rows`` with fixed-size sketches.

    Values with fewer than ``min_rows`` rows are not worth salting. The counts are approximate,
    which affects how a join is partitioned but never its result.
    """
    sketches = (expr(f"approx_top_k({_key_hash(key)}, {MAX_HOT_KEYS})") for key in keys)
    row_count, *top_k_counts = rows.agg(count("*"), *sketches).first()
    bucket_size = row_count / (
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    threshold = max(min_rows, bucket_size)
    return [
        SkewedKey(
            key,
            {value: math.ceil(n / bucket_size) for value, n in counts if n > threshold},
        )
        for key, counts in zip(keys, top_k_counts)
    ]


def _is_broadcastable(table: DataFrame) -> bool:
    size_bytes = table.agg(total(octet_length(to_json(struct("*"))))).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
