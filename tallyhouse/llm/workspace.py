"""Intermediate tables in the shared checkpoint folder, with salted joins for hot keys."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from tallyhouse.operators.joins import (
    MAX_HOT_KEYS,
    SALT_BUCKETS_PER_TASK,
    SkewedKey,
    with_row_hash,
)
from tallyhouse.session import fallback_settings, get_shuffle_partitions
from tallyhouse.sources import scratch
from tallyhouse.sources.files import Location

STORE_SETTINGS = {
    # A step's shuffle files are not read again once it is materialized, so free them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is held twice off-heap and is processed in slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Keys with at most this many rows are not worth salting.
MIN_SLICE_ROWS = 200


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table with one row per key, plus the salting configuration for its hot keys."""

    table: DataFrame
    key: SkewedKey

    def attach(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join this table to ``df``, salting hot keys with a hash of ``spread_by``."""
        hashed = df.withColumn("row_hash", F.hash(spread_by))
        return self.key.lookup(hashed, self.table, how).drop("row_hash")

    def attach_stored(
        self, df: DataFrame, row_id: str, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`attach` for a direct table read, where row positions salt even duplicates."""
        return self.key.lookup(with_row_hash(df, row_id), self.table, how).drop(
            "row_hash"
        )


class Workspace:
    """Storage for the intermediate tables of one operator call. They survive executor loss."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._steps = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it with its lineage truncated."""
        return _materialize(df, self.folder / f"step-{next(self._steps)}")

    def summarize(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        having: str = "true",
    ) -> KeyedTable:
        """Materialize ``aggregates`` and the row count ``n_rows`` per key, and detect hot keys."""
        aggregated = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *aggregates)
        table = self.store(aggregated.filter(having))
        return KeyedTable(table, _collect_hot_keys(table, keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKey:
    """Find the hot values of ``keys``. Counts are exact, so the result is deterministic."""
    return _collect_hot_keys(df.groupBy(*keys).agg(F.count("*").alias("n_rows")), keys)


def find_hot_document_keys(df: DataFrame) -> SkewedKey:
    """Find the hot ``(doc_id, text_hash)`` keys, reading text only for hot document ids."""
    candidates = df.filter(find_hot_keys(df, ["doc_id"]).is_hot())
    return find_hot_keys(candidates, ["doc_id", "text_hash"])


def _collect_hot_keys(counts: DataFrame, keys: Sequence[str]) -> SkewedKey:
    top_keys = (
        counts.filter(col("n_rows") > MIN_SLICE_ROWS)
        .select(xxhash64(*keys).alias("key_hash"), "n_rows")
        .orderBy(desc("n_rows"), "key_hash")
        .take(MAX_HOT_KEYS)
    )
    max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(counts.sparkSession)
    buckets = {
        key: min(math.ceil(n_rows / MIN_SLICE_ROWS), max_buckets)
        for key, n_rows in top_keys
    }
    return SkewedKey(keys, buckets)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a workspace that is deleted when the block exits successfully."""
    with scratch.temporary_folder(spark, purpose) as folder:
        yield Workspace(folder)


_results_workspace: ContextVar[Workspace | None] = ContextVar("results", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the result tables of operators called in the block when it exits successfully.

    Some, such as token ids, are as large as the corpus. Write the results out inside the block.
    """
    with workspace(spark, "results") as ws:
        reset_token = _results_workspace.set(ws)
        try:
            yield
        finally:
            _results_workspace.reset(reset_token)


def persist_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to back a result that the caller will read later.

    The table outlives the operator's workspace and is deleted only by :func:`temporary_results`.
    """
    if ws := _results_workspace.get():
        return ws.store(df)
    return _materialize(df, scratch.new_scratch_location(df.sparkSession, purpose))


def _materialize(df: DataFrame, folder: Location) -> DataFrame:
    with fallback_settings(df.sparkSession, STORE_SETTINGS):
        return scratch.store(df, folder)
